"""Reading the rental tables and writing results."""

from roomlens.sources.exports import load_export, write_export
from roomlens.sources.geojson import scan_geojson, shapes_to_geojson
from roomlens.sources.sinks import stored, write_table, write_term_scores, write_tsv
from roomlens.sources.tables import read_table, scan_tsv

__all__ = [
    "load_export",
    "read_table",
    "scan_geojson",
    "scan_tsv",
    "shapes_to_geojson",
    "stored",
    "write_export",
    "write_table",
    "write_term_scores",
    "write_tsv",
]
