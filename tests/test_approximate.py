"""Approximate jobs stay within their stated error of the exact figures."""

import math

from roomlens.plans.catalog import job


def test_approx_profile_within_five_percent(spark, sf001):
    exact = {r.column_name: r.n_distinct for r in job("column_profile")(spark, sf001).collect()}
    approx = {r.column_name: r.n_distinct for r in job("approx_column_profile")(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for name, n in exact.items():
        assert abs(approx[name] - n) <= math.ceil(0.05 * n), name


def test_frequent_terms_thresholds(spark, sf001):
    exact = {r.term: (r.df, r.n_docs) for r in job("term_document_frequency")(spark, sf001).collect()}
    got = {r.term: (r.df, r.n_docs, r.idf) for r in job("approx_term_document_frequency")(spark, sf001).collect()}
    n_docs = next(iter(exact.values()))[1]
    for term, (df, _) in exact.items():
        if df >= 0.01 * n_docs:
            assert term in got
        if df < 0.005 * n_docs:
            assert term not in got
    for term, (df, nd, idf) in got.items():
        assert nd == n_docs
        assert abs(df - exact[term][0]) <= 0.005 * n_docs
        assert idf == nd / df
