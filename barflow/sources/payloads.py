"""Quote payload decoding.

A response body is JSON of the form ``{"Meta Data": {...}, "Time Series
(Daily)": {"YYYY-MM-DD": {"1. open": ..., ..., "5. volume": ...}}}``. Bodies are
parsed once into a VARIANT with ``try_parse_json`` (invalid JSON gives NULL),
the series is read as a map and exploded on the executors: no body ever passes
through the driver, and a 1 MB body is just one row of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions import finite_double, parse_date_key, whole_number

SERIES_KEY = "Time Series (Daily)"

# Provider field names of one daily entry, mapped to bar columns.
FIELDS = [("open", "1. open"), ("high", "2. high"), ("low", "3. low"),
          ("close", "4. close"), ("volume", "5. volume")]

# Top-level keys the provider uses for rate-limit and error messages.
PROVIDER_MESSAGE_KEYS = ["Note", "Information", "Error Message"]

PRICE_FIELDS = ["open", "high", "low", "close"]


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def requested_symbol(c: Column | str = "symbol") -> Column:
    """The symbol as requested, trimmed and upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def _with_end(text: Column) -> Column:
    """The text as the first element of an array, before an end marker. Parsers
    ignore what follows the end of a value; a text that goes on after its own end
    never reaches the marker."""
    return F.concat(F.lit("["), text, F.lit(',"#end"]'))


def _marked(text: Column) -> Column:
    return F.try_parse_json(_with_end(text))


def _repeated_keys_resolved(text: Column) -> Column:
    """Valid JSON that the VARIANT parser refuses because an object repeats a key:
    the parts that are read later, with the last value of each key. NULL for text
    that is not JSON."""
    day = ", ".join(f"`{key}`: string" for _, key in FIELDS)
    messages = ", ".join(f"`{key}`: string" for key in PROVIDER_MESSAGE_KEYS)
    found = F.from_json(text, f"struct<`{SERIES_KEY}`: map<string, struct<{day}>>, {messages}>")
    keys = F.map_keys(found[SERIES_KEY])
    from_end = lambda e: F.array_position(F.reverse(keys), e["key"])
    last = F.filter(F.map_entries(found[SERIES_KEY]), lambda e, i: from_end(e) == F.size(keys) - i)
    resolved = F.to_json(F.struct(F.map_from_entries(last).alias(SERIES_KEY), *[found[key].alias(key) for key in PROVIDER_MESSAGE_KEYS]))
    parts = F.from_json(_with_end(text), "array<string>")
    return F.when((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == "#end"), _marked(resolved))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``series`` (MAP<STRING, VARIANT> or NULL), ``good`` and ``reason``.

    ``reason`` is NULL for a good response, otherwise the first that applies of
    no_response, http_error, empty, invalid_json, provider_message, no_series.
    """
    # The parsed body comes out of a one-row generator: Catalyst never inlines
    # a generator's output into later filters, so each body is parsed once
    # (a pushed-down filter would otherwise re-parse it once per reference).
    body = F.struct(F.coalesce(_marked(F.col("payload")), _repeated_keys_resolved(F.col("payload"))).alias("_body"))
    parsed = payloads.select("*", F.inline(F.array(body)))
    series = F.expr(f"try_variant_get(_body, \"{_path(SERIES_KEY).replace('$', '$[0]', 1)}\", 'map<string,variant>')")
    top = F.expr("try_variant_get(_body, '$[0]', 'map<string,variant>')")
    parsed = parsed.withColumn("series", series).withColumn("_top", top)
    has_series = F.col("series").isNotNull() & (F.size("series") > 0)
    has_message = F.col("_top").isNotNull() & F.exists(
        F.map_keys("_top"), lambda k: k.isin(PROVIDER_MESSAGE_KEYS)
    )
    status = F.col("http_status")
    reason = (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status != 200, F.lit("http_error"))
        .when(F.col("payload").isNull() | F.col("payload").rlike(r"^\s*$"), F.lit("empty"))
        .when(F.expr("try_variant_get(_body, '$[1]', 'string') is distinct from '#end' or try_variant_get(_body, '$[2]', 'variant') is not null"),
              F.lit("invalid_json"))
        .when(has_series, F.lit(None).cast("string"))
        .when(has_message, F.lit("provider_message"))
        .otherwise(F.lit("no_series"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("good", F.col("reason").isNull())
        .drop("_body", "_top")
    )


def _field_text(entry: Column, key: str) -> Column:
    return F.expr(f"try_variant_get({entry}, \"{_path(key)}\", 'string')")


def series_entries(classified: DataFrame) -> DataFrame:
    """One row per (payload_id, date key) of every good response, with the raw
    field texts ``raw_open`` ... ``raw_volume`` (NULL for missing or JSON null)."""
    good = classified.where(F.col("good"))
    exploded = good.select(
        "payload_id",
        requested_symbol("symbol").alias("symbol"),
        "requested_at",
        F.explode("series").alias("date_key", "_entry"),
    )
    cols = [F.col("payload_id"), F.col("symbol"), F.col("requested_at"), F.col("date_key")]
    cols += [_field_text("_entry", key).alias(f"raw_{name}") for name, key in FIELDS]
    return exploded.select(*cols)


def typed_entries(entries: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed columns from the raw texts: non-finite or non-numeric text is NULL,
    volume must be a whole number, an impossible date key gives NULL trade_date."""
    cols = [F.col("payload_id"), F.col("symbol"), F.col("requested_at"), F.col("date_key"),
            parse_date_key("date_key").alias("trade_date")]
    cols += [finite_double(f"raw_{name}").alias(name) for name in PRICE_FIELDS]
    cols.append(whole_number("raw_volume").alias("volume"))
    if keep_raw:
        cols += [F.col(f"raw_{name}") for name, _ in FIELDS]
    return entries.select(*cols)


def parse_daily_series(payloads: DataFrame) -> DataFrame:
    """Every date entry of every good response, typed, with no deduplication."""
    typed = typed_entries(series_entries(classify_payloads(payloads)))
    return typed.select("payload_id", "symbol", "date_key", "trade_date",
                        *PRICE_FIELDS, "volume")


def payload_failures(payloads: DataFrame) -> DataFrame:
    """Fetch attempts that yield no bars, with the first reason that applies."""
    return classify_payloads(payloads).where(~F.col("good")).select(
        "payload_id", requested_symbol("symbol").alias("symbol"), "requested_at",
        "attempt", "reason"
    )


def quote_value_errors(payloads: DataFrame) -> DataFrame:
    """Every unusable value inside good responses, one row per field, plus a
    ``date`` row for a key that is not a real calendar date."""
    typed = typed_entries(series_entries(classify_payloads(payloads)), keep_raw=True)
    checks = [
        F.when(F.col(name).isNull(),
               F.struct(F.lit(name).alias("field"), F.col(f"raw_{name}").alias("raw_value")))
        for name, _ in FIELDS
    ]
    checks.append(
        F.when(F.col("trade_date").isNull(),
               F.struct(F.lit("date").alias("field"), F.col("date_key").alias("raw_value")))
    )
    return (
        typed.select("payload_id", "date_key", F.explode(F.filter(F.array(*checks),
                                                                  lambda s: s.isNotNull())).alias("e"))
        .select("payload_id", "date_key", "e.field", "e.raw_value")
    )


def ingest_payloads(payloads: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Typed bar table from raw responses: one row per (symbol, trade_date),
    taken from the good response with the latest requested_at, then the
    larger payload_id. Entries with an impossible date key are dropped."""
    typed = typed_entries(series_entries(classify_payloads(payloads))).where(
        F.col("trade_date").isNotNull()
    )
    if symbols is not None:
        typed = typed.where(F.col("symbol").isin([s.strip().upper() for s in symbols]))
    latest = F.max_by(
        F.struct(*PRICE_FIELDS, "volume"), F.struct("requested_at", "payload_id")
    )
    return (
        typed.groupBy("symbol", "trade_date")
        .agg(latest.alias("b"))
        .select("symbol", "trade_date", *[F.col(f"b.{c}").alias(c) for c in PRICE_FIELDS],
                F.col("b.volume").alias("volume"))
    )


def latest_payload_per_symbol(payloads: DataFrame) -> DataFrame:
    """The latest good response per symbol with the span of dates it covers."""
    classified = classify_payloads(payloads).where(F.col("good"))
    described = classified.select(
        requested_symbol("symbol").alias("symbol"),
        "payload_id", "requested_at", "output_size",
        F.size("series").cast("long").alias("entries"),
        F.array_min(F.transform(F.map_keys("series"), parse_date_key)).alias("first_date"),
        F.array_max(F.transform(F.map_keys("series"), parse_date_key)).alias("last_date"),
    )
    latest = F.max_by(
        F.struct("payload_id", "requested_at", "output_size", "entries", "first_date", "last_date"),
        F.struct("requested_at", "payload_id"),
    )
    return described.groupBy("symbol").agg(latest.alias("p")).select("symbol", "p.*")


def fetch_outcomes(payloads: DataFrame) -> DataFrame:
    """Fetch attempts per requested symbol: successes, HTTP failures, unusable
    bodies, retries and the last success."""
    c = classify_payloads(payloads)
    http_failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    return c.groupBy(requested_symbol("symbol").alias("symbol")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("good")).alias("ok"),
        F.count_if(http_failed).alias("http_failed"),
        F.count_if(~F.col("good") & ~http_failed).alias("bad_body"),
        F.max("attempt").alias("max_attempt"),
        F.max(F.when(F.col("good"), F.col("requested_at"))).alias("last_ok_at"),
    )


def read_payload_files(spark, path: str, symbols: list[str] | None = None) -> DataFrame:
    """Landed response files, one JSON document per file, named by symbol
    (``<SYMBOL>.json``): rows of (symbol, payload), ready for
    ``classify_payloads`` once given the fetch columns.

    Each file is one row read whole, so a large body stays in one task and is
    never collected; the symbol comes from the file name, never the body.
    """
    raw = spark.read.option("wholetext", True).text(path).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1).alias("stem"),
        F.col("value").alias("payload"))
    out = raw.select(requested_symbol("stem").alias("symbol"), "payload")
    if symbols is not None:
        out = out.where(F.col("symbol").isin([s.strip().upper() for s in symbols]))
    return out


def as_responses(files: DataFrame, requested_at=None) -> DataFrame:
    """Give landed file rows the columns of a fetch attempt: a successful
    response (status 200) with a running id, so they flow through the same
    decoder as stored responses."""
    ts = F.current_timestamp() if requested_at is None else F.lit(requested_at).cast("timestamp")
    return files.select(
        F.monotonically_increasing_id().alias("payload_id"), "symbol",
        ts.alias("requested_at"), F.lit("full").alias("output_size"),
        F.lit(1).alias("attempt"), F.lit(200).alias("http_status"), "payload")
