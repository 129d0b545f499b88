"""Allow and block decisions for page addresses: rules first, then a list of addresses.

The list may be long, so most addresses are cleared by a blocked Bloom filter: a
listed address sets four bits in one 64-bit block. The filter has a block for
every four addresses, so that it lets about one other address in a hundred
through. It is broadcast as rows of ``BLOCKS_IN_ROW`` blocks, and never has more
than ``most_blocks`` (64 MB); with more than 32 million addresses it only lets
more through to the exact hash join that follows and removes its false
positives. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that say where a visitor came from, not what the page shows.
TRACKING = r"(?:utm_[^=&]*|ref|fbclid|gclid|sessionid)"

BLOCKS_IN_ROW = 1024


def address(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path and the rest; all empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise("")
    until = lambda text, *marks: text if not marks else until(F.substring_index(text, marks[0], 1), *marks[1:])
    host = until(rest, "/", "?", "#")
    path = until(F.substring(rest, F.length(host) + 1, F.length(rest)), "?", "#")
    tail = F.substring(rest, F.length(host) + F.length(path) + 1, F.length(rest))
    return F.translate(host, UPPER, LOWER), path, tail


def canonical(url: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, ``www.`` or ``m.``, default port, tracking or fragment."""
    host, path, tail = address(url)
    host = F.regexp_replace(F.regexp_replace(host, r"^(?:www|m)\.", ""), r":(?:80|443)\z", "")
    query = F.substring_index(F.when(tail.startswith("?"), F.substring(tail, 2, F.length(tail))).otherwise(""), "#", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(rf"\A{TRACKING}(?:=|\z)")))
    path = F.regexp_replace(path, r"/+\z", "")
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path`` each) that fits, else NULL; of equally long ones the first in order."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def bloom_bits(text: Column) -> Column:
    """The bits of an address in its block."""
    h = F.xxhash64(text, F.lit("bits"))
    bits = F.lit(0).cast("bigint")
    for k in range(4):
        place = F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return bits


def block_of(name: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(blocks))


def bloom_filter(names: DataFrame, blocks: int) -> DataFrame:
    """The filter of the addresses ``name``: ``_row`` and its ``_blocks``, none left out."""
    empty = names.sparkSession.range(blocks).select(F.col("id").alias("_block"), F.lit(0).cast("bigint").alias("_set"))
    some = names.select(block_of(F.col("name"), blocks).alias("_block"), bloom_bits(F.col("name")).alias("_set"))
    merged = some.unionAll(empty).groupBy("_block").agg(F.bit_or("_set").alias("_set"))
    return (merged.groupBy(F.floor(F.col("_block") / BLOCKS_IN_ROW).alias("_row"))
            .agg(F.sort_array(F.collect_list(F.struct("_block", "_set")))["_set"].alias("_blocks")))


def passes(pages: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """``pages`` with ``_maybe``: whether the filter has all bits of the address ``name``."""
    block, bits = block_of(F.col("name"), blocks), bloom_bits(F.col("name"))
    found = F.get(F.col("_blocks"), F.pmod(block, F.lit(BLOCKS_IN_ROW)).cast("int"))
    return (pages.join(F.broadcast(bloom), F.floor(block / BLOCKS_IN_ROW) == F.col("_row"))
            .withColumn("_maybe", found.bitwiseAND(bits) == bits).drop("_row", "_blocks"))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url",
                most_blocks: int = 1 << 23) -> DataFrame:
    """key, ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` (allow or block) of every row.

    ``rules`` maps ``host/path`` to its verdict and holds for subdomains and for
    paths that begin so; the longest rule wins. Without a rule an address is
    blocked if ``listed`` (string column ``url``) has it in any spelling of
    :func:`canonical`. NULL addresses and those without ``://`` have an empty
    host and path, are never listed and are allowed.
    """
    host, path, _ = address(F.col(url))
    names = written(listed.select(canonical(F.col("url")).alias("name")).where("name <> ''").distinct(), "url-list")
    blocks = max(1, min(most_blocks, names.count() // 4))
    judged = pages.select(F.col(key).alias("_key"), host.alias("host"), path.alias("path"),
                          canonical(F.col(url)).alias("name"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = passes(judged, bloom_filter(names, blocks), blocks)
    columns = ["_key", "host", "path", "rule"]
    clear = judged.where(~F.col("_maybe")).select(*columns, F.lit(False).alias("listed"))
    exact = names.select(F.col("name").alias("_name"))
    maybe = judged.where("_maybe").join(exact, F.col("name") == F.col("_name"), "left")
    both = clear.unionAll(maybe.select(*columns, F.col("_name").isNotNull().alias("listed")))
    verdict = F.when(F.col("listed"), "block").otherwise("allow")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    return both.select(F.col("_key").alias(key), "host", "path", "rule", "listed", verdict.alias("verdict"))
