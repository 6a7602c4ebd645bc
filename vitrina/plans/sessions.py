"""Session jobs: decode action logs, rebuild carts and confirmations, store orders."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.text import collapse_spaces
from vitrina.operators import contacts as CT
from vitrina.operators import search as S
from vitrina.operators import sessions as SS
from vitrina.plans.search import load_index, search_hits, search_hydrate
from vitrina.session import delete_folder, matching_paths, materialize, path_exists, run_folder
from vitrina.sources.tables import read_table


def decoded_actions(spark: SparkSession, base: str) -> DataFrame:
    return SS.decode_actions(read_table(spark, base, "session_actions"))


def decode_actions(spark: SparkSession, base: str) -> DataFrame:
    return decoded_actions(spark, base)


def session_epochs(spark: SparkSession, base: str) -> DataFrame:
    return SS.with_epochs(decoded_actions(spark, base)).select("session_id", "seq", "kind", "epoch")


def session_hits(spark: SparkSession, base: str, actions: DataFrame) -> DataFrame:
    """Hydrated hits of every distinct (query_id, top_k) searched in the log."""
    qv = S.query_vectors(read_table(spark, base, "search_requests"))
    requests = SS.search_requests_of(actions, qv)
    hits = search_hits(load_index(spark, base), requests)
    return hits.select(
        F.col("query_id").alias("req"), "rank", "item_id", "name", "price", "stock", "color", "size"
    )


def replay_log(spark: SparkSession, base: str, log: DataFrame, **kw) -> dict[str, DataFrame]:
    """Replay a raw action log; searches are answered from the index built from ``base``."""
    actions = materialize(SS.with_epochs(SS.decode_actions(log)))
    hits = materialize(session_hits(spark, base, actions))
    return SS.replay(actions, hits, **kw)


def replay(spark: SparkSession, base: str, **kw) -> dict[str, DataFrame]:
    return replay_log(spark, base, read_table(spark, base, "session_actions"), **kw)


def session_context(spark: SparkSession, base: str) -> DataFrame:
    return replay(spark, base)["context"]


def resolve_product_ref(spark: SparkSession, base: str) -> DataFrame:
    return replay(spark, base)["resolved"].select(
        "session_id", "seq", "product_ref", "item_id", "matched_by"
    )


def cart_lines(spark: SparkSession, base: str) -> DataFrame:
    return replay(spark, base)["cart"].select(
        "session_id",
        "seq",
        "epoch",
        "outcome",
        "item_id",
        "line_quantity",
        F.col("cart_total").cast("double").alias("cart_total"),
    )


def cart_summary(spark: SparkSession, base: str) -> DataFrame:
    return replay(spark, base)["summary"]


ORDER_COLUMNS = (
    "order_id",
    "session_id",
    "seq",
    "customer_name",
    "customer_phone",
    "items",
    "total_items",
    "total_amount",
    "currency",
    "status",
    "created_at",
)


def flagged_outcomes(cart: DataFrame) -> DataFrame:
    """Add-to-cart outcomes, flagging lines whose quantity exceeds the stock seen at admission.

    Stock is checked only when a line is first admitted; later adds raise the
    quantity without a check, so this flag is how over-committed lines show.
    """
    return cart.select(
        "session_id",
        "seq",
        "epoch",
        "outcome",
        "item_id",
        "line_quantity",
        "cart_total",
        (F.col("line_quantity") > F.col("_line.stock")).alias("exceeds_stock"),
    )


def cart_outcomes_flagged(spark: SparkSession, base: str) -> DataFrame:
    return flagged_outcomes(replay(spark, base)["cart"]).withColumn(
        "cart_total", F.col("cart_total").cast("double")
    )


def failed(confirmations: DataFrame) -> DataFrame:
    """Confirmations that made no order: the cart was empty or no valid contact was given."""
    return confirmations.filter(F.col("confirm_status") != "success").select(
        "session_id", "seq", "epoch", "ts", "kind", F.col("confirm_status").alias("reason")
    )


def failed_confirmations(spark: SparkSession, base: str) -> DataFrame:
    return failed(replay(spark, base)["confirmations"])


def confirm_orders(spark: SparkSession, base: str) -> DataFrame:
    return replay(spark, base)["orders"].select(*ORDER_COLUMNS)


def order_flatten(spark: SparkSession, base: str) -> DataFrame:
    return SS.flatten_orders(replay(spark, base)["orders"])


def funnel(serving: DataFrame, actions: DataFrame, hits: DataFrame, cart: DataFrame, orders: DataFrame) -> DataFrame:
    """Per published product: times shown, added, refused for lack of stock, and ordered.

    The hits of each distinct search are counted once, weighted by how often it was made.
    """
    searches = actions.where((F.col("kind") == "search_products") & (F.col("top_k") > 0))
    made = searches.groupBy(SS.request_key("query_id", "top_k").alias("req")).agg(F.count(F.lit(1)).alias("times"))
    shown = hits.select("req", "item_id").join(made, "req").groupBy("item_id").agg(F.sum("times").alias("shown"))
    carted = cart.groupBy("item_id").agg(
        F.count_if(F.col("outcome").isin("success", "updated")).alias("added"), F.count_if(F.col("outcome") == "insufficient_stock").alias("refused")
    )
    lines = orders.select(F.explode("items").alias("line")).select("line.*")
    ordered = lines.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("long").alias("units"), F.sum("subtotal").cast("double").alias("revenue")
    )
    joined = serving.select("item_id", "product_id")
    for side in (shown, carted, ordered):
        joined = joined.join(side, "item_id", "left")
    return joined.fillna(0)


def product_funnel(spark: SparkSession, base: str) -> DataFrame:
    """How often each published product was seen, put in the cart, refused and ordered."""
    actions = materialize(SS.with_epochs(decoded_actions(spark, base)))
    hits = materialize(session_hits(spark, base, actions))
    result = SS.replay(actions, hits)
    return funnel(load_index(spark, base).serving, actions, hits, result["cart"], result["orders"])


def term_figures(requests: DataFrame, answered: DataFrame, carted: DataFrame) -> DataFrame:
    """Per wording of ``requests`` (``query_id, query``): how many there were, were answered, and led to the cart.

    ``answered`` and ``carted`` hold the ``query_id`` of those that did, in any number of rows. Case
    and spacing don't tell wordings apart; a missing text counts as empty.
    """
    one = requests.groupBy("query_id").agg(F.min("query").alias("query"))
    marked = lambda ids, name: ids.select("query_id").distinct().withColumn(name, F.lit(1))
    found = one.join(marked(answered, "hit"), "query_id", "left").join(marked(carted, "cart"), "query_id", "left")
    return found.groupBy(collapse_spaces(F.lower(F.coalesce("query", F.lit("")))).alias("term")).agg(
        F.count(F.lit(1)).alias("requests"), F.count("hit").alias("answered"), F.count("cart").alias("carted")
    )


def carted_searches(actions: DataFrame, context: DataFrame, cart: DataFrame) -> DataFrame:
    """``query_id`` of the searches that were a session's latest when it put something in the cart."""
    added = cart.where(F.col("outcome").isin("success", "updated")).select("session_id", "seq")
    latest = context.join(added, ["session_id", "seq"]).select("session_id", F.col("last_search_seq").alias("seq")).distinct()
    return actions.where("kind = 'search_products'").join(latest, ["session_id", "seq"]).select("query_id").distinct()


def search_terms(spark: SparkSession, base: str) -> DataFrame:
    """What shoppers ask for, and how often it was found and went into the cart."""
    actions = materialize(SS.with_epochs(decoded_actions(spark, base)))
    result = SS.replay(actions, materialize(session_hits(spark, base, actions)))
    requests = read_table(spark, base, "search_requests").select("query_id", "query")
    return term_figures(requests, search_hydrate(spark, base), carted_searches(actions, result["context"], result["cart"]))


def write_orders(orders: DataFrame, path: str) -> None:
    """Store orders partitioned by order date, one row per order_id, the newest write kept.

    Each date of the new orders is rewritten from the union of what it held and the
    new orders; columns that one side lacks are null there. The union is staged in
    full first, and the staged copy goes only after the dates were replaced. If a
    run breaks off in between, the next one takes up what it had staged.
    """
    spark = orders.sparkSession
    fresh = orders.withColumn("order_date", F.to_date("created_at"))
    join = lambda a, b: a.unionByName(b, allowMissingColumns=True)
    broken_off = [done.rpartition("/")[0] for done in matching_paths(spark, f"{path}-staging-*/_SUCCESS")]
    sources = [spark.read.parquet(folder).withColumn("_rank", F.lit(0)) for folder in broken_off]
    combined = reduce(join, sources, fresh.withColumn("_rank", F.lit(2)))
    if path_exists(spark, path):
        current = spark.read.option("mergeSchema", True).parquet(path)
        dates = combined.select("order_date").distinct()
        combined = join(combined, current.join(dates, "order_date", "left_semi").withColumn("_rank", F.lit(1)))
    kept = [c for c in combined.columns if c != "_rank"]
    winners = combined.groupBy("order_id").agg(F.max_by(F.struct(*kept), "_rank").alias("o")).select("o.*")
    staged = f"{path}-staging-{uuid.uuid4().hex[:12]}"
    winners.write.parquet(staged)
    (
        spark.read.parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_date")
        .parquet(path)
    )
    delete_folder(spark, staged)


def run_session_job(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """The whole session job: outcomes, orders, order records and cart summaries."""
    result = replay(spark, base)
    paths = {
        "outcomes": f"{out_dir}/outcomes",
        "confirmations": f"{out_dir}/confirmations",
        "orders": f"{out_dir}/orders",
        "records": f"{out_dir}/order_records",
        "summaries": f"{out_dir}/cart_summaries",
    }
    flagged_outcomes(result["cart"]).write.mode("overwrite").parquet(paths["outcomes"])
    result["confirmations"].write.mode("overwrite").parquet(paths["confirmations"])
    write_orders(result["orders"].select(*ORDER_COLUMNS), paths["orders"])
    stored = spark.read.parquet(paths["orders"])
    SS.flatten_orders(stored).write.mode("overwrite").parquet(paths["records"])
    result["summary"].write.mode("overwrite").parquet(paths["summaries"])
    return paths


def session_orders(spark: SparkSession, base: str) -> DataFrame:
    paths = run_session_job(spark, base, run_folder(spark, "sessions"))
    return spark.read.parquet(paths["orders"]).select(
        "order_id", "session_id", "seq", "total_items", "total_amount", "created_at"
    )


def order_sink(spark: SparkSession, base: str) -> DataFrame:
    """Store the orders twice into one table and read it back: one row per order."""
    orders = replay(spark, base)["orders"].select(*ORDER_COLUMNS)
    path = run_folder(spark, "order-sink")
    write_orders(orders, path)
    write_orders(orders, path)
    return spark.read.parquet(path).select("order_id", "order_date", "total_items", "total_amount")


def _contacts(spark: SparkSession, base: str) -> DataFrame:
    actions = decoded_actions(spark, base)
    return CT.cleanse_contacts(
        actions.filter(F.col("kind") == "collect_customer_data").select("session_id", "seq", "raw_input")
    )


def split_contacts(spark: SparkSession, base: str) -> DataFrame:
    return _contacts(spark, base).select("session_id", "seq", "raw_input", "raw_name", "raw_phone")


def normalize_names(spark: SparkSession, base: str) -> DataFrame:
    return _contacts(spark, base).select("session_id", "seq", "name")


def normalize_phones(spark: SparkSession, base: str) -> DataFrame:
    return _contacts(spark, base).select("session_id", "seq", "phone")


def validate_contacts(spark: SparkSession, base: str) -> DataFrame:
    return _contacts(spark, base).select("session_id", "seq", "name", "phone", "is_valid", "reason")


CONTACT_COLUMNS = ("session_id", "seq", "raw_input", "name", "phone", "is_valid", "reason")


def run_contact_job(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Write accepted and rejected contacts; together they are the whole input."""
    contacts = _contacts(spark, base).select(*CONTACT_COLUMNS)
    path = f"{out_dir}/contacts"
    contacts.write.mode("overwrite").partitionBy("is_valid").parquet(path)
    return {"accepted": f"{path}/is_valid=true", "rejected": f"{path}/is_valid=false", "all": path}


def contact_cleansing(spark: SparkSession, base: str) -> DataFrame:
    paths = run_contact_job(spark, base, run_folder(spark, "contacts"))
    return spark.read.parquet(paths["all"]).select(*CONTACT_COLUMNS)


def confirmation_intent(spark: SparkSession, base: str, whole_words: bool = False) -> DataFrame:
    turns = read_table(spark, base, "conversations").filter(F.col("role") == "user")
    return turns.select(
        "conv_id", "turn", CT.consent(F.col("text"), whole_words=whole_words).alias("is_confirmation")
    )


def recent_turns(spark: SparkSession, base: str, limit: int = 20) -> DataFrame:
    return CT.recent_turns(read_table(spark, base, "conversations"), limit)
