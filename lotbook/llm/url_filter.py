"""Classify captured URLs against blocklists and allowlists as of each fetch time.

A list is a change log of entries (list_name, pattern, action, effective_at, expires_at). A pattern is a domain,
which also matches its subdomains, with an optional path prefix: 'example.com' or 'example.com/forum'. The
action is 'block', 'allow' or 'remove'. This module uses only Spark's built-in functions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lotbook.llm.joins import join_lookup_table
from lotbook.sources.scratch import checkpoint_to_parquet

# Captures the host and path, skipping the optional scheme, user info and port.
URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = ("verdict", "list_name", "pattern", "valid_from", "valid_to")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return validity intervals: list_name, pattern, action, valid_from, valid_to (exclusive; null if open-ended).

    An entry is valid until it expires or is superseded by a later one for the same list and pattern. Timestamp
    ties are broken by action (block, then allow, then remove) and then by latest expiry. Entries without a host,
    an effective time or a known action are ignored; those with a null list name are treated as one list.
    """
    valid_entries = entries.selectExpr(
        "CAST(list_name AS STRING) AS list_name",
        f"{_host_sql('pattern')} AS host",
        f"{_path_segments_sql('pattern')} AS segments",
        f"array_position(array{ACTIONS}, lower(CAST(action AS STRING))) AS strength",
        "CAST(effective_at AS TIMESTAMP) AS valid_from",
        "CAST(expires_at AS TIMESTAMP) AS expires_at",
    ).filter("host != '' AND strength > 0 AND valid_from IS NOT NULL")
    changes = (
        valid_entries.groupBy(
            "list_name", expr("concat_ws('/', host, segments) AS pattern"), "valid_from"
        )
        .agg(expr("max(struct(strength, expires_at IS NULL, expires_at)) AS entry"))
        .withColumn("day", expr(_epoch_day_sql("valid_from")))
    )
    # Find the next change within the day, then across days, so no window partition holds a pattern's full history.
    days = changes.groupBy("list_name", "pattern", "day").agg(
        expr("min(valid_from) AS first_change")
    )
    days = days.selectExpr(
        "* EXCEPT (first_change)",
        "lead(first_change) OVER (PARTITION BY list_name, pattern ORDER BY day) AS later",
    )
    next_in_day_sql = "lead(valid_from) OVER (PARTITION BY list_name, pattern, day ORDER BY valid_from)"
    intervals = join_lookup_table(
        changes, checkpoint_to_parquet(days), ["list_name", "pattern", "day"], "inner"
    ).selectExpr(
        "list_name",
        "pattern",
        f"element_at(array{ACTIONS}, int(entry.strength)) AS action",
        "valid_from",
        f"least(entry.expires_at, coalesce({next_in_day_sql}, later)) AS valid_to",
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `verdict` and the best matching entry to each row of (page_id, url, fetched_at, ...).

    The entry's list_name, pattern, valid_from and valid_to follow the verdict; input columns with these
    names are replaced. Entries valid at `fetched_at` are ranked by longest domain, then longest path, then
    block over allow, then list name descending. The verdict is 'block', 'allow', 'unlisted' if no entry
    matches, or 'invalid' for a row without a host or a fetch time.
    """
    passthrough = [
        name for name in captures.columns if name.lower() not in VERDICT_COLUMNS
    ]
    return _with_verdict(captures, entries).select(
        *(col("capture")[name].alias(name) for name in passthrough), *VERDICT_COLUMNS
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the captures that were allowed or unlisted at fetch time, preserving all their columns."""
    return (
        _with_verdict(captures, entries)
        .filter("verdict IN ('allow', 'unlisted')")
        .select("capture.*")
    )


def _with_verdict(captures: DataFrame, entries: DataFrame) -> DataFrame:
    intervals = checkpoint_to_parquet(build_validity_intervals(entries))
    fetches = captures.selectExpr(
        "struct(*) AS capture",
        "page_id",
        "CAST(url AS STRING) AS url",
        "CAST(fetched_at AS TIMESTAMP) AS fetched_at",
    )
    candidates = _probes(fetches.select("url", "fetched_at"), intervals)
    # Join by day first to avoid joining every capture of a hot domain to that domain's full history.
    daily_intervals = join_lookup_table(
        candidates.select("pattern", "day").distinct(),
        intervals,
        ["pattern"],
        "inner",
        spread_by="day",
    ).filter(
        f"day BETWEEN {_epoch_day_sql('valid_from')} AND coalesce({_epoch_day_sql('valid_to')}, day)"
    )
    matches = join_lookup_table(
        candidates,
        checkpoint_to_parquet(daily_intervals),
        ["pattern", "day"],
        "inner",
        spread_by="url",
    ).filter("valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)")
    best_matches = matches.groupBy("url", "fetched_at").agg(
        expr(
            "max(struct(closeness, action, list_name, pattern, valid_from, valid_to)) AS entry"
        )
    )
    best_matches = checkpoint_to_parquet(
        best_matches.select("url", "fetched_at", "entry.*").drop("closeness")
    )
    default_verdict_sql = f"if({_host_sql('url')} != '' AND fetched_at IS NOT NULL, 'unlisted', 'invalid')"
    joined = join_lookup_table(
        fetches, best_matches, ["url", "fetched_at"], "left", spread_by="page_id"
    )
    return joined.withColumn(
        "verdict", expr(f"coalesce(action, {default_verdict_sql})")
    )


def _probes(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each fetch into its candidate patterns, up to the maximum domain and path depth in the lists."""
    max_labels, max_depth = intervals.selectExpr(
        "coalesce(max(size(split(substring_index(pattern, '/', 1), '[.]'))), 1)",
        "coalesce(max(size(split(pattern, '/'))) - 1, 0)",
    ).first()
    url_parts = fetches.selectExpr(
        "*", f"{_host_sql('url')} AS host", f"{_path_segments_sql('url')} AS segments"
    )
    return (
        url_parts.filter("fetched_at IS NOT NULL")
        .selectExpr(
            "*",
            f"explode(sequence(1, least(size(split(host, '[.]')), {max_labels}))) AS labels",
        )
        .selectExpr(
            "*", f"explode(sequence(0, least(size(segments), {max_depth}))) AS depth"
        )
        .selectExpr(
            "url",
            "fetched_at",
            f"{_epoch_day_sql('fetched_at')} AS day",
            "concat_ws('/', substring_index(host, '.', -labels), slice(segments, 1, depth)) AS pattern",
            f"labels * {max_depth + 1} + depth AS closeness",
        )
    )


def _url_part_sql(url_col: str, group_index: int) -> str:
    return f"regexp_extract(coalesce(CAST({url_col} AS STRING), ''), r'{URL_PATTERN}', {group_index})"


def _host_sql(url_col: str) -> str:
    return f"trim(BOTH '.' FROM lower({_url_part_sql(url_col, 1)}))"


def _path_segments_sql(url_col: str) -> str:
    return f"array_remove(split({_url_part_sql(url_col, 2)}, '/'), '')"


def _epoch_day_sql(timestamp_col: str) -> str:
    return f"floor(unix_seconds({timestamp_col}) / 86400)"
