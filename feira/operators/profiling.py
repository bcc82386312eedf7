"""Profiling of raw and cleaned tables: column profiles, value counts, null patterns, shapes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from feira.sources.marketplace import MARKETPLACE_TABLES

T = Mapping[str, DataFrame]

# Categorical columns inspected by value counts, as (table, column).
VALUE_COUNT_COLUMNS = (
    ("order_headers", "order_status"),
    ("order_payments", "payment_type"),
    ("order_payments", "payment_installments"),
    ("order_reviews", "review_score"),
    ("customers", "customer_state"),
    ("sellers", "seller_state"),
    ("products", "product_category_name"),
    ("geolocation", "geolocation_state"),
)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _pct(count_col, n_col):
    """100 * count / n rounded half away from zero to 3 places; 0 for an empty table."""
    return F.when(n_col > 0, F.round(count_col * 100.0 / n_col, 3)).otherwise(F.lit(0.0))


def _distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df`` (rows holding nulls are distinct rows too) with its
    multiplicity in ``__rows``; partial aggregation collapses repeated rows before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("__rows"))


def _column_counts(grouped: DataFrame, table_name: str) -> DataFrame:
    """Per column of one table, from its :func:`_distinct_rows`: type, null/negative/zero
    shares and the table's duplicate rows, each a multiplicity-weighted sum."""
    cols = [c for c in grouped.columns if c != "__rows"]
    numeric = {f.name for f in grouped.schema.fields if isinstance(f.dataType, NumericType)} - {"__rows"}
    types = {f.name: f.dataType.simpleString() for f in grouped.schema.fields}
    zero = F.lit(0).cast("long")
    k = F.col("__rows")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, k)), zero)

    counts = grouped.agg(
        F.coalesce(F.sum(k), zero).alias("n"),
        *[weighted(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(cols)],
        *[(weighted(F.col(c) < 0) if c in numeric else zero).alias(f"neg_{i}") for i, c in enumerate(cols)],
        *[(weighted(F.col(c) == 0) if c in numeric else zero).alias(f"zero_{i}") for i, c in enumerate(cols)],
        F.count("*").alias("distinct_rows"),
    )
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.lit(types[c]).alias("data_type"),
                        _pct(F.col(f"null_{i}"), F.col("n")).alias("null_pct"),
                        _pct(F.col(f"neg_{i}"), F.col("n")).alias("neg_pct"),
                        _pct(F.col(f"zero_{i}"), F.col("n")).alias("zero_pct"),
                        (F.col("n") - F.col("distinct_rows")).cast("long").alias("duplicate"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ),
    )


# Table and name of each profiled column with the number that stands for it in shuffled cells.
Numbers = Mapping[tuple[str, str], int]


def _numbered(columns: Iterable[tuple[str, str]]) -> Numbers:
    return {column: number for number, column in enumerate(columns)}


def _column_values(df: DataFrame, table_name: str, numbers: Numbers) -> DataFrame:
    """(number of the column, value as text) for every non-null cell."""
    cells = [F.struct(F.lit(numbers[table_name, c]).alias("column"), F.col(c).cast("string").alias("value")) for c in df.columns]
    return df.select(F.inline(F.array(*cells))).where(F.col("value").isNotNull())


def profile_frames(frames: Mapping[str, DataFrame], sample: int = 20) -> DataFrame:
    """One row per (table, column): type, null/negative/zero shares, duplicate rows,
    distinct count and the ``sample`` smallest distinct values as text.

    The counts come from each table grouped by all its columns (see
    :func:`_column_counts`).  The cells of all tables go through one
    distributed distinct on (column number, value); distinct counts are a
    grouped count of it, and the smallest values come from a ranked window
    whose per-partition limit keeps only ``sample`` candidates per column
    before they are gathered, so no column's values are ever collected in
    one task.  (Taking the cells from the grouped rows instead would group
    every table twice, as Spark cannot share the two differently pruned
    groupings.)
    """
    names = list(frames)
    per_column = _union([_column_counts(_distinct_rows(frames[n]), n) for n in names])
    numbers = _numbered((n, c) for n in names for c in frames[n].columns)
    values = _union([_column_values(frames[n], n, numbers) for n in names])
    return _with_distinct_values(per_column, values, numbers, sample)


def _with_distinct_values(per_column: DataFrame, values: DataFrame, numbers: Numbers, sample: int) -> DataFrame:
    """Attach distinct counts and the smallest distinct values to per-column counts."""
    values = values.distinct()
    n_unique = values.groupBy("column").agg(F.count("*").alias("n_unique"))
    rank = F.row_number().over(Window.partitionBy("column").orderBy("value"))
    smallest = (
        values.select("column", "value", rank.alias("r"))
        .where(F.col("r") <= sample)
        .groupBy("column")
        .agg(F.array_sort(F.collect_list("value")).alias("sample_unique"))
    )
    number = F.create_map(*[F.lit(x) for (table, c), n in numbers.items() for x in (f"{table}.{c}", n)])
    return (
        per_column.withColumn("column", number[F.concat_ws(".", "table_name", "feature")])
        .join(n_unique, "column", "left")
        .join(smallest, "column", "left")
        .select(
            "table_name",
            "feature",
            "data_type",
            "null_pct",
            "neg_pct",
            "zero_pct",
            "duplicate",
            F.coalesce(F.col("n_unique"), F.lit(0)).cast("long").alias("n_unique"),
            F.coalesce(F.col("sample_unique"), F.array().cast("array<string>")).alias("sample_unique"),
        )
    )


def profile_table(df: DataFrame, table_name: str, sample: int = 20) -> DataFrame:
    """Column profile of one table."""
    return profile_frames({table_name: df}, sample)


def profile_tables(t: T, names: Sequence[str] = MARKETPLACE_TABLES) -> DataFrame:
    """Column profiles of every table in ``names``."""
    return profile_frames({n: t[n] for n in names})


def wide_order_table(t: T) -> DataFrame:
    """Each order left-joined to its customer, lines, sellers, products, English category,
    payments and reviews: one row per order x line x payment x review.

    Lines meet their sellers, products and categories first, while they are
    still one row per line; the orders then meet lines, payments and reviews
    on ``order_id`` alone, so those three joins share one partitioning and the
    widened rows are never shuffled again.  The rows are the same as joining
    in the order listed, because each line-level join condition is false for
    an order without lines.
    """
    orders, parts = _wide_parts(t)
    wide = orders
    for frame, _ in parts.values():
        wide = wide.join(frame, "order_id", "left")
    return wide.select(*WIDE_COLUMNS)


# Columns of the wide order table, grouped by the part of the order they describe.
HEADER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
)
LINE_COLUMNS = (
    "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    "seller_zip_code_prefix", "seller_city", "seller_state",
    "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    "product_category_name_english",
)
PAYMENT_COLUMNS = ("payment_sequential", "payment_type", "payment_installments", "payment_value")
REVIEW_COLUMNS = (
    "review_id", "review_score", "review_comment_title", "review_comment_message",
    "review_creation_date", "review_answer_timestamp",
)
WIDE_COLUMNS = HEADER_COLUMNS + LINE_COLUMNS + PAYMENT_COLUMNS + REVIEW_COLUMNS

WIDE_ORDER_TABLE_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
       s.seller_zip_code_prefix, s.seller_city, s.seller_state,
       p.product_category_name, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
       t.product_category_name_english,
       pay.payment_sequential, pay.payment_type, pay.payment_installments, pay.payment_value,
       r.review_id, r.review_score, r.review_comment_title, r.review_comment_message,
       r.review_creation_date, r.review_answer_timestamp
FROM order_headers o
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
LEFT JOIN order_payments pay ON pay.order_id = o.order_id
LEFT JOIN order_reviews r ON r.order_id = o.order_id
"""


def _wide_parts(t: T) -> tuple[DataFrame, dict[str, tuple[DataFrame, tuple[str, ...]]]]:
    """The parts a wide row is made of: the order with its customer, and per order its
    lines (with seller, product and English category), payments and reviews."""
    orders = t["order_headers"].join(t["customers"], "customer_id", "left").select(*HEADER_COLUMNS)
    lines = (
        t["order_items"]
        .join(t["sellers"], "seller_id", "left")
        .join(t["products"], "product_id", "left")
        .join(t["product_category_name_translation"], "product_category_name", "left")
        .select("order_id", *LINE_COLUMNS)
    )
    sides = {
        "line": (lines, LINE_COLUMNS),
        "payment": (t["order_payments"].select("order_id", *PAYMENT_COLUMNS), PAYMENT_COLUMNS),
        "review": (t["order_reviews"].select("order_id", *REVIEW_COLUMNS), REVIEW_COLUMNS),
    }
    return orders, sides


def _numeric_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}


def _part_counts(df: DataFrame, cols: Sequence[str], keys: Sequence[str], name: str, distinct: bool) -> DataFrame:
    """Per key: rows of one part, their null counts (negative and zero counts for
    numeric columns) and, if asked, distinct rows of the part.

    With ``distinct`` the part is first grouped by key and all its columns, so
    each distinct row carries its multiplicity and every count is a weighted
    sum over distinct rows; rows holding nulls are distinct rows too.
    """
    numeric = _numeric_columns(df)
    if distinct:
        grouped = df.groupBy(*dict.fromkeys([*keys, *cols])).agg(F.count("*").alias("__rows"))
        weight = F.col("__rows")
        aggs = [F.sum(weight).alias(f"{name}__k"), F.count("*").alias(f"{name}__d")]
    else:
        grouped, weight = df, F.lit(1)
        aggs = [F.count("*").alias(f"{name}__k")]

    def weighted(cond: Column, alias: str) -> Column:
        return F.sum(F.when(cond, weight).otherwise(0)).alias(alias)

    for c in cols:
        aggs.append(weighted(F.col(c).isNull(), f"{c}__null"))
        if c in numeric:
            aggs.append(weighted(F.col(c) < 0, f"{c}__neg"))
            aggs.append(weighted(F.col(c) == 0, f"{c}__zero"))
    return grouped.groupBy(*keys).agg(*aggs)


def _wide_counts(t: T, by: Sequence[Column] = (), distinct: bool = False) -> tuple[DataFrame, dict[str, str]]:
    """Counts over the rows of :func:`wide_order_table` without building them.

    An order with l lines, p payments and r reviews has max(l,1) x max(p,1) x
    max(r,1) wide rows, and a line column is null in (its null lines, or 1 if
    there are no lines) x max(p,1) x max(r,1) of them; likewise for every part.
    So each part is counted per order (partially aggregated, so a hot order
    costs nothing extra), the per-order counts are joined one to one, and the
    products of counts are summed, grouped by ``by`` (expressions over the
    order's columns).  Distinct wide rows of an order are the product of the
    parts' distinct counts, because a wide row is one combination of parts and
    rows of different orders differ in ``order_id``.

    Returns the summed counts (``rows``, ``distinct_rows`` when asked, and
    ``<column>__null``/``__neg``/``__zero``) and the data type of every column.
    """
    orders, sides = _wide_parts(t)
    types = {f.name: f.dataType.simpleString() for f in orders.schema.fields}
    numeric = _numeric_columns(orders)
    by_names = [f"by{i}" for i in range(len(by))]
    keyed = orders.withColumns(dict(zip(by_names, by))) if by_names else orders
    head = _part_counts(keyed, HEADER_COLUMNS, ["order_id", *by_names], "order", distinct)
    joined = head
    for name, (frame, cols) in sides.items():
        types.update({f.name: f.dataType.simpleString() for f in frame.schema.fields if f.name in cols})
        numeric |= _numeric_columns(frame.select(*cols))
        joined = joined.join(_part_counts(frame, cols, ["order_id"], name, distinct), "order_id", "left")

    def rows_of(name):
        k = F.coalesce(F.col(f"{name}__k"), F.lit(0))
        return k, F.greatest(k, F.lit(1))

    factor = {"order": F.col("order__k")}
    present = {}
    for name in sides:
        present[name], factor[name] = rows_of(name)
    parts = {"order": HEADER_COLUMNS, **{name: cols for name, (_, cols) in sides.items()}}

    def rows_factor(leaving_out: str | None = None) -> Column:
        """Product of the parts' row factors, leaving out one part if named."""
        out = F.lit(1).cast("long")
        for part, f in factor.items():
            if part != leaving_out:
                out = out * f
        return out

    sums = [F.sum(rows_factor()).alias("rows")]
    if distinct:
        d = F.col("order__d")
        for name in sides:
            d = d * F.greatest(F.coalesce(F.col(f"{name}__d"), F.lit(0)), F.lit(1))
        sums.append(F.sum(d).alias("distinct_rows"))
    for name, cols in parts.items():
        weight = rows_factor(leaving_out=name)
        empty = present.get(name, F.lit(1)) == 0
        for c in cols:
            # A part without rows still gives one wide row, with nulls in its columns.
            sums.append(F.sum(F.when(empty, 1).otherwise(F.col(f"{c}__null")) * weight).alias(f"{c}__null"))
            if c in numeric:
                for kind in ("neg", "zero"):
                    sums.append(F.sum(F.when(empty, 0).otherwise(F.col(f"{c}__{kind}")) * weight).alias(f"{c}__{kind}"))
    grouped = joined.groupBy(*by_names).agg(*sums) if by_names else joined.agg(*sums)
    return grouped, types


def profile_wide_order_table(t: T, sample: int = 20) -> DataFrame:
    """Column profile of the wide order table (normally built from cleaned tables).

    The same rows as :func:`profile_table` of :func:`wide_order_table`, computed
    from per-order counts (see :func:`_wide_counts`) and from the distinct values
    of each part, so the order x line x payment x review rows are never built.
    """
    counts, types = _wide_counts(t, distinct=True)
    n = F.coalesce(F.col("rows"), F.lit(0))
    zero = F.lit(0).cast("long")

    def count(c, kind):
        name = f"{c}__{kind}"
        return F.coalesce(F.col(name), zero) if name in counts.columns else zero

    per_column = counts.select(
        F.lit("wide_order_table").alias("table_name"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.lit(types[c]).alias("data_type"),
                        _pct(count(c, "null"), n).alias("null_pct"),
                        _pct(count(c, "neg"), n).alias("neg_pct"),
                        _pct(count(c, "zero"), n).alias("zero_pct"),
                        (n - F.coalesce(F.col("distinct_rows"), zero)).cast("long").alias("duplicate"),
                    )
                    for c in WIDE_COLUMNS
                ]
            )
        ),
    )
    # Every part row of an order that exists appears in at least one wide row,
    # so the wide table's values are those of the parts of existing orders.
    orders, sides = _wide_parts(t)
    existing = t["order_headers"].select("order_id")
    numbers = _numbered(("wide_order_table", c) for c in WIDE_COLUMNS)
    values = _union(
        [_column_values(orders, "wide_order_table", numbers)]
        + [
            _column_values(frame.join(existing, "order_id", "left_semi").select(*cols), "wide_order_table", numbers)
            for frame, cols in sides.values()
        ]
    )
    return _with_distinct_values(per_column, values, numbers, sample)


def missingness_matrix(t: T) -> DataFrame:
    """Share of nulls per column of the wide order table, per purchase month ('yyyy-MM').

    Computed from per-order counts (see :func:`_wide_counts`), grouped by the
    purchase month, without building the wide rows; the 40 null counts are
    unpivoted to one row per (month, column).
    """
    bucket = F.substring(F.col("order_purchase_timestamp").cast("string"), 1, 7)
    counts, _ = _wide_counts(t, by=[bucket])
    return counts.select(
        F.col("by0").alias("bucket"),
        "rows",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"), (F.col(f"{c}__null") / F.col("rows")).alias("null_fraction")
                    )
                    for c in WIDE_COLUMNS
                ]
            )
        ),
    ).select("bucket", "column_name", "rows", "null_fraction")


MISSINGNESS_MATRIX_SQL = f"""
WITH w AS ({WIDE_ORDER_TABLE_SQL}),
b AS (SELECT substr(CAST(order_purchase_timestamp AS VARCHAR), 1, 7) AS bucket, * FROM w)
""" + "\nUNION ALL\n".join(
    f"SELECT bucket, '{c}' AS column_name, COUNT(*) AS rows, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / COUNT(*) AS null_fraction FROM b GROUP BY bucket"
    for c in WIDE_COLUMNS
)


def value_counts_report(t: T, columns: Sequence[tuple[str, str]] = VALUE_COUNT_COLUMNS) -> DataFrame:
    """Frequencies of the non-null values of categorical columns.

    Each table is read once: its inspected columns are unpivoted to
    (column, value as text) pairs and counted in one aggregation.
    """
    by_table: dict[str, list[str]] = {}
    for table, col in columns:
        by_table.setdefault(table, []).append(col)
    parts = []
    for table, cols in by_table.items():
        cells = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        )
        parts.append(
            t[table]
            .select(cells.alias("cell"))
            .select("cell.column_name", "cell.value")
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count("*").alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "rows")
        )
    return _union(parts)


VALUE_COUNTS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{tb}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, COUNT(*) AS rows "
    f"FROM {tb} WHERE {c} IS NOT NULL GROUP BY {c}"
    for tb, c in VALUE_COUNT_COLUMNS
)


def table_shapes(raw: T, clean: T, names: Sequence[str] = MARKETPLACE_TABLES) -> DataFrame:
    """Row and column counts of every table before ('raw') and after ('clean') cleaning."""
    parts = []
    for stage, bundle in (("raw", raw), ("clean", clean)):
        for name in names:
            df = bundle[name]
            parts.append(
                df.agg(F.count("*").alias("rows")).select(
                    F.lit(name).alias("table_name"),
                    F.lit(stage).alias("stage"),
                    "rows",
                    F.lit(len(df.columns)).cast("long").alias("columns"),
                )
            )
    return _union(parts)
