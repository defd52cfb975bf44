from __future__ import annotations

from pyspark.sql.functions import desc

from postlake.sources.exports import export_csv, read_export
from tests.samples import day


def test_csv_export_overwrites_and_preserves_values_and_order(spark, table, tmp_path):
    names = [
        None,
        "",
        " padded ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "back\\slash",
        "#ñ日本",
    ]
    rows = [(index, name, day(index), index / 3) for index, name in enumerate(names)]
    report_df = table("place int, name string, day date, rate double", *rows)
    export_csv(report_df.limit(1), str(tmp_path))
    export_csv(report_df.repartition(4).orderBy(desc("place")), str(tmp_path))
    assert read_export(spark, str(tmp_path), report_df.schema).collect() == rows[::-1]
