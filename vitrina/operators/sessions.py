"""Replay of shopping-session action logs into carts, confirmations and orders.

A session's state (latest hits, cart, customer, awaiting-confirmation flag)
is rebuilt from its action log with windows ordered by ``seq`` and equi-joins
keyed by ``(session_id, epoch)``; no per-row Python runs. Running values
(epoch numbers, the latest search, cart totals, line quantities) are blocked
prefix scans (``running_aggregates``), and per-group values are grouped
aggregates joined back, so a session holding a large share of all actions is
spread over many tasks. The reasoning that makes this possible:

* a reset opens a new epoch, and all state is per ``(session_id, epoch)``;
* a cart line is admitted by the first add of its item whose hit has enough
  stock; later adds of it only add quantity, so admission is a grouped
  minimum and quantities are running sums;
* awaiting confirmation holds from a valid contact until the first
  successful confirmation after it, and a confirmation succeeds exactly when
  the cart already has a line (plus a contact for explicit confirmations),
  so it is a grouped minimum per contact segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.text import shortest_decimal
from vitrina.operators.common import running_aggregates
from vitrina.operators.contacts import cleanse_contacts, consent
from vitrina.session import materialize, utc_text

KINDS = ("search_products", "add_to_cart", "collect_customer_data", "confirm_order", "message", "reset")
DEFAULT_TOP_K = 5
DEFAULT_QUANTITY = 1

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _field(path: str, kind: str) -> F.Column:
    return F.expr(f"try_variant_get(_v, '$.{path}', '{kind}')")


def _is_integer(path: str) -> F.Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{path}'))").isin(*_INTEGER_TYPES)


def decode_actions(actions: DataFrame) -> DataFrame:
    """One typed row per distinct (session_id, seq); repeated deliveries are copies."""
    one = actions.dropDuplicates(["session_id", "seq"])
    parsed = one.withColumn("_v", F.expr("try_parse_json(arguments)"))
    is_object = F.expr("schema_of_variant(_v)").startswith("OBJECT")
    known = F.col("action").isin(*KINDS)
    kind = F.when(~known | ~F.coalesce(is_object, F.lit(False)), "error").otherwise(F.col("action"))
    a = F.col("action")
    pid_ok = _is_integer("product_id")
    error = (
        F.when(~known, "unknown_action")
        .when(~F.coalesce(is_object, F.lit(False)), "bad_arguments")
        .when((a == "add_to_cart") & ~F.coalesce(pid_ok, F.lit(False)), "bad_arguments")
    )
    return parsed.select(
        "session_id",
        "seq",
        "ts",
        kind.alias("kind"),
        F.when(kind == "search_products", _field("query_id", "bigint")).alias("query_id"),
        F.when(kind == "search_products", _field("query", "string")).alias("query"),
        F.when(
            kind == "search_products",
            F.coalesce(_field("top_k", "int"), F.lit(DEFAULT_TOP_K)),
        ).alias("top_k"),
        F.when((kind == "add_to_cart") & pid_ok, _field("product_id", "bigint")).alias(
            "product_ref"
        ),
        F.when(
            kind == "add_to_cart", F.coalesce(_field("quantity", "int"), F.lit(DEFAULT_QUANTITY))
        ).alias("quantity"),
        F.when(
            kind == "collect_customer_data", F.coalesce(_field("raw_input", "string"), F.lit(""))
        ).alias("raw_input"),
        F.when(kind == "message", _field("text", "string")).alias("text"),
        error.alias("error"),
    )


def with_epochs(decoded: DataFrame) -> DataFrame:
    """``epoch`` = resets at or before this seq in the session (a reset opens one)."""
    resets = F.when(F.col("kind") == "reset", 1).otherwise(0)
    scanned = running_aggregates(decoded, ["session_id"], "seq", {"epoch": ("sum", resets, "upto")})
    return scanned.withColumn("epoch", F.col("epoch").cast("int"))


def search_requests_of(actions: DataFrame, query_vectors: DataFrame) -> DataFrame:
    """Distinct (query_id, k) searches of the log with their vectors, keyed by ``req``.

    ``req`` stands for the pair, so hits can be computed once per distinct pair.
    """
    searches = actions.filter(F.col("kind") == "search_products").select(
        "query_id", F.col("top_k").alias("k")
    ).filter(F.col("query_id").isNotNull() & (F.col("k") > 0)).distinct()
    return searches.join(query_vectors.select("query_id", "vector"), "query_id").filter(
        F.col("vector").isNotNull()
    ).select(request_key("query_id", "k").alias("query_id"), "k", "vector")


def request_key(query_id: str, k: str) -> F.Column:
    """A 64-bit hash of the pair, for ids and depths of any size."""
    return F.xxhash64(F.col(query_id).cast("long"), F.col(k).cast("long"))


def replay(actions: DataFrame, hits: DataFrame, country_prefix: str = "51", whole_words: bool = False):
    """Replay decoded actions with epochs given the hits of every searched (query_id, k).

    ``hits``: ``req, rank, item_id, name, price, stock, color, size`` where
    ``req = request_key(query_id, k)``. Returns a dict of DataFrames:
    ``context``, ``resolved``, ``cart``, ``confirmations``, ``orders``,
    ``summary``.
    """
    keys = ["session_id", "epoch"]

    searches = actions.filter(F.col("kind") == "search_products").select(
        "session_id",
        "seq",
        F.when(F.col("top_k") > 0, request_key("query_id", "top_k")).alias("req"),
    )
    tops = hits.filter(F.col("rank") == 1).select("req", F.col("item_id").alias("_top"))
    searches = searches.join(tops, "req", "left")

    contacts = cleanse_contacts(
        actions.filter(F.col("kind") == "collect_customer_data").select("session_id", "seq", "raw_input"),
        country_prefix=country_prefix,
    ).select("session_id", "seq", "name", "phone", "is_valid")

    base = (
        actions.join(searches.select("session_id", "seq", "req", "_top"), ["session_id", "seq"], "left")
        .join(contacts, ["session_id", "seq"], "left")
        .withColumns(
            {
                "_search_seq": F.when(F.col("kind") == "search_products", F.col("seq")),
                "_valid_seq": F.when(F.col("is_valid"), F.col("seq")),
                "_consent": (F.col("kind") == "message") & consent(F.col("text"), whole_words=whole_words),
            }
        )
    )
    # Seqs rise within a session, so the latest earlier search or contact is
    # the largest earlier seq that has one.
    scanned = running_aggregates(
        base,
        keys,
        "seq",
        {
            "last_search_seq": ("max", F.col("_search_seq"), "before"),
            "top_item_id": ("last", F.col("_top"), "before"),
            "_contact_seq": ("max", F.col("_valid_seq"), "before"),
            "_segment": ("count", F.col("_valid_seq"), "before"),
        },
    )
    ctx = materialize(scanned)

    # Hits visible to each action: those of the latest earlier search.
    search_reqs = searches.select(
        "session_id", F.col("seq").alias("last_search_seq"), F.col("req").alias("_req")
    )
    adds = (
        ctx.filter(F.col("kind") == "add_to_cart")
        .select(*keys, "seq", "product_ref", "quantity", "error", "last_search_seq")
        .join(search_reqs, ["session_id", "last_search_seq"], "left")
    )
    hit_cols = ["item_id", "name", "price", "stock", "color", "size"]
    by_id = hits.select(
        F.col("req").alias("_req"),
        F.col("item_id").alias("product_ref"),
        *[F.col(c).alias(f"_id_{c}") for c in hit_cols],
    )
    by_rank = hits.select(
        F.col("req").alias("_req"),
        F.col("rank").cast("long").alias("product_ref"),
        *[F.col(c).alias(f"_rk_{c}") for c in hit_cols],
    )
    resolved = adds.join(by_id, ["_req", "product_ref"], "left").join(
        by_rank, ["_req", "product_ref"], "left"
    )
    id_hit = F.col("_id_item_id").isNotNull()
    rank_hit = F.col("_rk_item_id").isNotNull()
    resolved = resolved.select(
        *keys,
        "seq",
        "product_ref",
        "quantity",
        "error",
        F.when(id_hit, "id").when(rank_hit, "rank").alias("matched_by"),
        *[F.coalesce(F.col(f"_id_{c}"), F.col(f"_rk_{c}")).alias(c) for c in hit_cols],
    )

    # Cart lines: admission is the first add of an item with enough stock; the
    # admitted line (its seq and hit fields) is a grouped minimum per item.
    ok_ref = F.col("item_id").isNotNull() & F.col("error").isNull()
    admissions = (
        resolved.filter(ok_ref & (F.col("stock") >= F.col("quantity")))
        .groupBy(*keys, "item_id")
        .agg(
            F.min(F.struct("seq", "price", "name", "color", "size", "stock")).alias("_adm")
        )
    )
    cart = resolved.join(admissions, [*keys, "item_id"], "left").withColumn(
        "_admit", F.col("_adm.seq")
    )
    outcome = (
        F.when(~ok_ref, "error")
        .when(F.col("_admit").isNull() | (F.col("seq") < F.col("_admit")), "insufficient_stock")
        .when(F.col("seq") == F.col("_admit"), "success")
        .otherwise("updated")
    )
    cart = cart.withColumn("outcome", outcome)
    in_cart = F.col("outcome").isin("success", "updated")
    admitted = F.struct(
        F.col("_adm.price").alias("price"),
        F.col("_adm.name").alias("name"),
        F.col("_adm.color").alias("color"),
        F.col("_adm.size").alias("size"),
        F.col("_adm.stock").alias("stock"),
    )
    cart = running_aggregates(
        cart.withColumn("_line", F.when(F.col("seq") >= F.col("_admit"), admitted)),
        [*keys, "item_id"],
        "seq",
        {"line_quantity": ("sum", F.when(in_cart, F.col("quantity")), "upto")},
    ).withColumn("line_quantity", F.when(in_cart, F.col("line_quantity")).cast("int"))
    line_value = F.when(in_cart, F.col("_line.price") * F.col("quantity"))
    cart = cart.withColumns(
        {
            "_value": line_value,
            "_new_line": F.when(F.col("outcome") == "success", 1).otherwise(0),
        }
    ).drop("_adm")

    # Per action: lines and total of the cart just before it.
    cart_events = cart.select(*keys, "seq", "_value", "_new_line")
    state = running_aggregates(
        ctx.join(cart_events, [*keys, "seq"], "left"),
        keys,
        "seq",
        {
            "_lines_before": ("count", F.when(F.col("_new_line") == 1, F.lit(1)), "before"),
            "_lines_after": ("count", F.when(F.col("_new_line") == 1, F.lit(1)), "upto"),
            "_total_after": ("sum", F.col("_value"), "upto"),
        },
    ).withColumn("_total_after", F.coalesce(F.col("_total_after"), F.lit(0.0)))
    state = materialize(state)
    cart = materialize(
        cart.join(state.select(*keys, "seq", "_total_after"), [*keys, "seq"]).withColumnRenamed(
            "_total_after", "cart_total"
        )
    )

    # Confirmations and the awaiting flag: the first successful confirmation
    # of each contact segment is a grouped minimum.
    has_lines = F.col("_lines_before") > 0
    has_contact = F.col("_segment") > 0
    candidate = ((F.col("kind") == "confirm_order") | F.col("_consent")) & has_lines & has_contact
    first_success = (
        state.filter(candidate)
        .groupBy(*keys, "_segment")
        .agg(F.min("seq").alias("_first_success"))
    )
    state = state.join(first_success, [*keys, "_segment"], "left")
    awaiting = has_contact & (
        F.col("_first_success").isNull() | (F.col("_first_success") >= F.col("seq"))
    )
    state = state.withColumn("awaiting", awaiting)
    is_confirmation = (F.col("kind") == "confirm_order") | (F.col("_consent") & F.col("awaiting"))
    state = state.withColumn(
        "confirm_status",
        F.when(
            is_confirmation,
            F.when(~has_lines, "empty_cart").when(~has_contact, "no_customer").otherwise("success"),
        ),
    )
    contacts_by_seq = contacts.filter(F.col("is_valid")).select(
        "session_id",
        F.col("seq").alias("_contact_seq"),
        F.col("name").alias("customer_name"),
        F.col("phone").alias("customer_phone"),
    )
    state = materialize(state.join(contacts_by_seq, ["session_id", "_contact_seq"], "left"))

    context = state.select(
        "session_id",
        "seq",
        "epoch",
        "last_search_seq",
        "top_item_id",
        "customer_name",
        "customer_phone",
        "awaiting",
    )
    confirmations = state.filter(F.col("confirm_status").isNotNull()).select(
        *keys, "seq", "ts", "kind", "confirm_status", "customer_name", "customer_phone"
    )
    successes = confirmations.filter(F.col("confirm_status") == "success").withColumn(
        "order_id",
        F.concat(
            F.lit("ORD-"),
            F.regexp_replace(F.substring(utc_text(F.col("ts")), 1, 19), "[^0-9]", ""),
            F.lit("-"),
            F.col("session_id").cast("string"),
            F.lit("-"),
            F.col("seq").cast("string"),
        ),
    )

    # Order lines. An order lists every line admitted before its confirmation:
    # confirmations meet only the epoch's admitted lines (one row per order
    # line, the order's own content). Each line's quantity at that moment is
    # an as-of lookup: the item's adds and the confirmations that list it are
    # ordered by seq and the running quantity is carried forward, so no
    # confirmation is paired with every add.
    admitted_lines = cart.filter(F.col("outcome") == "success").select(
        *keys,
        "item_id",
        F.col("seq").alias("_admitted_at"),
        F.col("_line.price").alias("price"),
        F.col("_line.name").alias("name"),
        F.col("_line.color").alias("color"),
        F.col("_line.size").alias("size"),
    )
    listed = (
        successes.select(*keys, F.col("seq").alias("_confirm_seq"), "order_id")
        .join(admitted_lines, keys)
        .filter(F.col("_admitted_at") < F.col("_confirm_seq"))
    )
    running = cart.filter(in_cart).select(
        *keys, "item_id", "seq", F.col("line_quantity").alias("_qty")
    )
    probes = listed.withColumn("seq", F.col("_confirm_seq"))
    lines = (
        running_aggregates(
            probes.unionByName(running, allowMissingColumns=True),
            [*keys, "item_id"],
            "seq",
            {"quantity": ("last", F.col("_qty"), "upto")},
        )
        .withColumn("quantity", F.col("quantity").cast("int"))
        .filter(F.col("order_id").isNotNull())
    )
    item = F.struct(
        F.col("_admitted_at"),
        F.col("item_id"),
        F.col("name"),
        F.col("price"),
        F.col("quantity"),
        F.col("color"),
        F.col("size"),
        (F.col("price") * F.col("quantity")).alias("subtotal"),
    )
    per_order = lines.groupBy("order_id").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    items = F.transform(
        F.col("_items"),
        lambda i: F.struct(
            i["item_id"].alias("item_id"),
            i["name"].alias("name"),
            i["price"].alias("price"),
            i["quantity"].alias("quantity"),
            i["color"].alias("color"),
            i["size"].alias("size"),
            i["subtotal"].alias("subtotal"),
        ),
    )
    orders = successes.join(per_order, "order_id").select(
        "order_id",
        "session_id",
        "seq",
        "customer_name",
        "customer_phone",
        items.alias("items"),
        F.size("_items").cast("int").alias("total_items"),
        F.aggregate(F.col("_items"), F.lit(0.0), lambda acc, i: acc + i["subtotal"]).alias(
            "total_amount"
        ),
        F.lit("PEN").alias("currency"),
        F.lit("pending_payment").alias("status"),
        F.col("ts").alias("created_at"),
    )

    # Summary per epoch: state after its last action.
    final_cols = [
        "_lines_after", "_total_after", "_valid_seq", "customer_name", "customer_phone",
        "name", "phone", "is_valid",
    ]
    final = (
        state.groupBy(*keys)
        .agg(F.max_by(F.struct(*final_cols), "seq").alias("_final"))
        .select(*keys, "_final.*")
    )
    last_order = successes.groupBy(*keys).agg(
        F.max_by("order_id", "seq").alias("last_order_id")
    )
    summary = final.select(
        *keys,
        F.col("_lines_after").cast("int").alias("line_count"),
        F.col("_total_after").alias("cart_total"),
        "_valid_seq",
        "customer_name",
        "customer_phone",
        "name",
        "phone",
        "is_valid",
    ).withColumns(
        {
            "customer_name": F.when(F.col("is_valid"), F.col("name")).otherwise(F.col("customer_name")),
            "customer_phone": F.when(F.col("is_valid"), F.col("phone")).otherwise(
                F.col("customer_phone")
            ),
        }
    ).join(last_order, keys, "left").select(
        *keys, "line_count", "cart_total", "customer_name", "customer_phone", "last_order_id"
    )
    return {
        "context": context,
        "resolved": resolved,
        "cart": cart,
        "confirmations": confirmations,
        "orders": orders,
        "summary": summary,
    }


def flatten_orders(orders: DataFrame) -> DataFrame:
    """Orders as stored records: string fields plus a full JSON copy (nulls kept)."""
    created_text = utc_text(F.col("created_at"))
    doc = F.struct(
        F.col("order_id").alias("order_id"),
        F.struct(
            F.col("customer_name").alias("name"),
            F.col("customer_phone").alias("phone"),
            F.lit(None).cast("string").alias("email"),
            F.lit(None).cast("string").alias("address"),
        ).alias("customer"),
        F.col("items").alias("items"),
        F.col("total_items").alias("total_items"),
        F.col("total_amount").alias("total_amount"),
        F.col("currency").alias("currency"),
        F.col("status").alias("status"),
        created_text.alias("created_at"),
    )
    return orders.select(
        "order_id",
        F.coalesce(F.col("customer_name"), F.lit("")).alias("customer_name"),
        F.coalesce(F.col("customer_phone"), F.lit("")).alias("customer_phone"),
        F.lit("").alias("customer_email"),
        F.lit("").alias("customer_address"),
        shortest_decimal(F.col("total_amount")).alias("total_amount"),
        F.col("total_items").cast("string").alias("total_items"),
        F.col("status"),
        created_text.alias("created_at"),
        F.to_json(doc, {"ignoreNullFields": "false"}).alias("order_json"),
    )
