"""Catalogue features: sales-velocity quintiles, search text, z-scores, vectors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.operators.common import exact_quantiles

log = logging.getLogger(__name__)

# Labels of the five sales-velocity bins, slowest first.
VELOCITY_LABELS = ("Muy_Lenta", "Lenta", "Media", "Rápida", "Muy_Rápida")
QUINTILES = (0.2, 0.4, 0.6, 0.8)


def velocity_edges(
    catalog: DataFrame, column: str = "units_sold", approx_accuracy: int | None = None
) -> list[float | None]:
    """The four inner quintile edges of ``column``, rounded to six places.

    Exact edges interpolate linearly at position ``p * (n - 1)``.
    With ``approx_accuracy`` the edges come from ``percentile_approx``,
    whose rank error is at most ``n / approx_accuracy``.
    """
    if approx_accuracy is None:
        edges = exact_quantiles(catalog, column, QUINTILES)
    else:
        edges = catalog.agg(F.percentile_approx(column, list(QUINTILES), approx_accuracy)).first()[0]
    if edges is None:
        return [None] * len(QUINTILES)
    return [None if e is None else round(float(e), 6) for e in edges]


def with_sales_velocity(
    catalog: DataFrame, edges: list[float | None], column: str = "units_sold"
) -> DataFrame:
    """Bucket = number of edges strictly below the value; label by bucket."""
    value = F.col(column)
    below = [
        F.when(value > F.lit(e), 1).otherwise(0) if e is not None else F.lit(0) for e in edges
    ]
    bucket = below[0]
    for term in below[1:]:
        bucket = bucket + term
    bucket = F.when(value.isNotNull(), bucket.cast("int"))
    labels = F.array(*[F.lit(x) for x in VELOCITY_LABELS])
    return catalog.withColumn("bucket", bucket).withColumn(
        "sales_velocity", F.when(F.col("bucket").isNotNull(), F.element_at(labels, F.col("bucket") + 1))
    )


# Fixed Spanish translations of the search text; a value missing here is lower-cased.
CATEGORY_WORDS = {
    "Bikes": "bicicleta",
    "Accessories": "accesorio",
    "Clothing": "ropa",
    "Components": "componente",
}
SUBCATEGORY_WORDS = {
    "Mountain Bikes": "de montaña",
    "Road Bikes": "de ruta",
    "Touring Bikes": "de turismo",
    "Helmets": "casco",
    "Gloves": "guantes",
    "Jerseys": "jersey",
}
COLOR_WORDS = {
    "Black": "negro",
    "White": "blanco",
    "Red": "rojo",
    "Blue": "azul",
    "Yellow": "amarillo",
    "Silver": "plateado",
}


def _translate(col: F.Column, words: dict[str, str]) -> F.Column:
    lookup = F.create_map(*[F.lit(x) for kv in words.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, col), F.lower(col))


def with_description(
    catalog: DataFrame,
    category_words: dict[str, str] = CATEGORY_WORDS,
    subcategory_words: dict[str, str] = SUBCATEGORY_WORDS,
    color_words: dict[str, str] = COLOR_WORDS,
) -> DataFrame:
    """Spanish search text: category, subcategory, name, colour, size, sales class."""
    color = F.col("color")
    size = F.col("size")
    return catalog.withColumn(
        "description",
        F.concat_ws(
            " ",
            _translate(F.col("category"), category_words),
            _translate(F.col("subcategory"), subcategory_words),
            F.col("name"),
            F.when(color.isNotNull(), F.concat(F.lit("color "), _translate(color, color_words))),
            F.when(size.isNotNull(), F.concat(F.lit("talla "), size)),
            F.lower(F.col("sales_class")),
        ),
    )


FEATURES = ("list_price", "margin_pct", "stock", "units_sold", "priority_score")


def fit_moments(catalog: DataFrame, features=FEATURES) -> DataFrame:
    """Mean and population deviation of each feature, nulls read as 0 first.

    One row per feature: ``feature, position, mean, std``; a deviation of 0
    is stored as 1.
    """
    aggs = []
    for f in features:
        x = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(f"{f}__mean"), F.stddev_pop(x).alias(f"{f}__std")]
    wide = catalog.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(i).alias("position"),
            F.col(f"{f}__mean").alias("mean"),
            F.when(F.col(f"{f}__std") == 0, F.lit(1.0))
            .otherwise(F.col(f"{f}__std"))
            .alias("std"),
        )
        for i, f in enumerate(features)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("m")).select("m.*")


def with_features(catalog: DataFrame, moments: list, features=FEATURES) -> DataFrame:
    """Add ``features``: the z-scores as floats, from collected moments."""
    by_name = {m["feature"]: m for m in moments}
    zs = []
    for f in features:
        m = by_name[f]
        x = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        zs.append(((x - F.lit(m["mean"])) / F.lit(m["std"])).cast("float"))
    return catalog.withColumn("features", F.array(*zs))


TEXT_WIDTH = 384
VECTOR_WIDTH = TEXT_WIDTH + len(FEATURES)


def hybrid_vectors(
    items: DataFrame, text_vectors: DataFrame, text_width: int = TEXT_WIDTH
) -> tuple[DataFrame, DataFrame]:
    """Join items (``item_id, product_id, features``) to their text vectors.

    Returns ``(vectors, rejected)``: vectors are the text vector followed by
    the z-scores, not renormalised, and the job fails if any output width is
    not ``text_width + 5``; rejected rows carry the reason ``missing``,
    ``null`` or ``width``.
    """
    width = text_width + len(FEATURES)
    tv = text_vectors.select("product_id", F.col("vector").alias("_text"), F.lit(True).alias("_seen"))
    joined = items.join(tv, "product_id", "left")
    reason = (
        F.when(F.col("_seen").isNull(), "missing")
        .when(F.col("_text").isNull(), "null")
        .when(F.size("_text") != text_width, "width")
    )
    tagged = joined.withColumn("reason", reason)
    vec = F.concat(F.col("_text"), F.col("features"))
    vectors = tagged.filter(F.col("reason").isNull()).select(
        "item_id",
        "product_id",
        F.when(F.size(vec) == width, vec)
        .otherwise(F.raise_error(F.lit(f"vector width differs from {width}")))
        .cast(T.ArrayType(T.FloatType()))
        .alias("vector"),
    )
    rejected = tagged.filter(F.col("reason").isNotNull()).select("item_id", "product_id", "reason")
    return vectors, rejected
