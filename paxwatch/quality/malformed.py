"""Detect structural errors in CSV text and report their line numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.functions.delimited import ends_inside_quotes, split_cells, split_lines
from paxwatch.sources.intake import OK, UNCLOSED_QUOTE
from paxwatch.sources.parsing import once

NO_HEADER, EXTRA_CELLS = "empty", "extra_cells"


def _line_number(index: Column) -> Column:
    """Return the physical line number where an entry of ``_lines`` starts, counting line breaks inside quotes."""
    preceding_text = F.array_join(F.slice("_lines", 1, index), "")
    return index + F.size(F.split(preceding_text, "\n"))


def validate_csv(df: DataFrame, sep: str = ";") -> DataFrame:
    """Validate each ``content`` value independently, preserving all input columns. Null is treated as empty.

    ``status`` is ``unclosed_quote``, ``empty`` (no header), ``extra_cells`` (a record is longer than the header) or
    ``ok``, and ``fault_line`` is where the unterminated or first long record starts. ``records`` counts the complete
    records; ``short_records`` and ``long_records`` count those with fewer or more cells than the header.
    """
    content = F.coalesce("content", F.lit(""))
    widths = F.col("_widths")
    has_unclosed_quote = F.col("_unclosed")
    cell_counts = F.transform(
        "_lines",
        lambda line: F.when(line == "", 0).otherwise(F.size(split_cells(line, sep))),
    )
    nonempty_widths = F.array_remove(widths, 0)
    header_width = F.col("_header_width")
    record_widths = F.slice(
        nonempty_widths,
        2,
        F.greatest(
            F.size(nonempty_widths) - 1 - has_unclosed_quote.cast("int"), F.lit(0)
        ),
    )
    parsed = (
        df.withColumn("_unclosed", once(ends_inside_quotes(content, sep)))
        .withColumn("_lines", once(split_lines(content, sep)))
        .withColumn("_widths", once(cell_counts))
        .withColumn("_header_width", once(F.get(nonempty_widths, 0)))
    )

    long_records = F.size(F.filter(record_widths, lambda width: width > header_width))
    last_nonempty_index = F.array_max(
        F.transform(widths, lambda width, index: F.when(width > 0, index))
    )
    first_long_index = F.array_min(
        F.transform(widths, lambda width, index: F.when(width > header_width, index))
    )
    status = (
        F.when(has_unclosed_quote, UNCLOSED_QUOTE)
        .when(header_width.isNull(), NO_HEADER)
        .when(long_records > 0, EXTRA_CELLS)
    )
    metrics = {
        "fault_line": F.when(
            has_unclosed_quote, _line_number(last_nonempty_index)
        ).when(long_records > 0, _line_number(first_long_index)),
        "records": F.size(record_widths),
        "short_records": F.size(
            F.filter(record_widths, lambda width: width < header_width)
        ),
        "long_records": long_records,
    }
    metric_cols = (
        metric.cast("bigint").alias(name) for name, metric in metrics.items()
    )
    return parsed.select(
        *df.columns, status.otherwise(OK).alias("status"), *metric_cols
    )
