"""The summary report as a plain text file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANNER = "============= Results ============="
RULE = "================================="

# Display labels of the row totals, in report order.
ROW_LABELS = {"left_rows": "Left rows", "right_rows": "Right rows", "matched_pairs": "Matched pairs"}


def report_lines(report: DataFrame) -> DataFrame:
    """Lines of the text layout, with an ``order`` column.

    Layout: a banner, the three row totals, a rule, one ``<column>: n``
    line per compared column (zeros included) and the rule again.
    """
    label = F.col("metric")
    for metric, text in ROW_LABELS.items():
        label = F.when(F.col("metric") == metric, F.lit(text)).otherwise(label)
    body = report.select(
        (F.col("position").cast("long") * 10).alias("order"),
        F.format_string("%s: %d", label, F.col("value")).alias("line"),
    )
    frame = report.sparkSession.createDataFrame(
        [(0, BANNER), (35, RULE), (1_000_000_000, RULE)], "order int, line string"
    )
    return body.unionByName(frame.select(F.col("order").cast("long"), "line"))


def write_report_text(report: DataFrame, path: str) -> None:
    """Write the report as one text file (one part file in ``path``).

    The report has one row per compared column plus three, so a single
    writer task is bounded by the schema width, not by the data.
    """
    lines = report_lines(report)
    lines.repartition(1).sortWithinPartitions("order").select("line").write.mode("overwrite").text(path)
