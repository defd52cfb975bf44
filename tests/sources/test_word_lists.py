from __future__ import annotations

from pyspark.sql.functions import col

from postlake.sources.word_lists import read_markers, read_terms
from tests.samples import values


def test_reads_lexicons_from_csv_and_text_files(spark, table, tmp_path):
    (tmp_path / "markers.csv").write_text("the,en\nEl, es\n")
    # The offensive terms are synthetic.
    (tmp_path / "terms.txt").write_text("Zork \n\ndrök\n", encoding="utf-8")
    assert read_markers(spark, f"{tmp_path}/markers.csv").labels == ["en", "es"]
    matched_terms = read_terms(spark, f"{tmp_path}/terms.txt").found_in(col("text"))
    assert values(table("text string", ("DRÖK, you zork",)), matched_terms) == [
        ["drök", "zork"]
    ]
