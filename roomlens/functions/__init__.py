"""Column expressions shared by the jobs; all built-in Spark, no Python UDFs."""
from roomlens.functions.money import round_half_up, whole_dollars
from roomlens.functions.text import amenity_list, multiset_overlap, word_tokens

__all__ = [
    "amenity_list",
    "multiset_overlap",
    "round_half_up",
    "whole_dollars",
    "word_tokens",
]
