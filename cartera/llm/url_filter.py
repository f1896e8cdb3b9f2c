"""Blocking of listed web addresses, with host and path rules that overrule the list.

The list may hold billions of addresses. A blocked Bloom filter, one 64-bit word for
each block, passes the few pages that may be listed; only these are joined
with the list itself, which removes the false positives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartera.llm.texts import settled

#: (verdict, host suffix, start of the path): the longest that fits decides.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Listed addresses for each word of the filter, about: one unlisted page in fifty passes.
BLOCK_ADDRESSES = 8
#: Words up to which the filter is sent to every executor; with 16 bytes a row that is 16 MB.
SENT_BLOCKS = 1 << 20
#: Bits that an address sets in its block.
FILTER_BITS = 4

#: Parameters that tell where a visitor came from, not which page is meant.
TRACKING = r"(?i)^(utm(_[^=]*)?|gclid|dclid|fbclid|msclkid|yclid|igshid|mc_[ce]id)(=|$)"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """Lower-cased (A-Z) text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without one."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def query(url: Column) -> Column:
    """The parameters in order of their text, without those for tracking, after a ``?``; empty without any."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(found, "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    return F.array_join(F.transform(F.sort_array(kept), lambda p, i: F.concat(F.when(i == 0, "?").otherwise("&"), p)), "")


def canonical(url: Column) -> Column:
    """Host without ``www.`` or ``m.``, path without a closing ``/`` or ``.html``, and query:
    the same page under its usual spellings. Empty for a text that is no address."""
    return F.concat(F.regexp_replace(host(url), r"^(www|m)\.", ""), F.regexp_replace(path(url), r"(/|\.html)$", ""), query(url))


def rule_for(host: Column, path: Column, rules=RULES, of=lambda rule: rule[1] + rule[2]) -> Column:
    """What ``of`` gives for the longest rule that fits the address, else null.

    A rule fits its host and every subdomain, where the path starts as the rule's does.
    """
    chosen = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1] + r[2])):
        fits = (host == rule[1]) | host.endswith("." + rule[1])
        chosen = F.when(fits & path.startswith(rule[2]), F.lit(of(rule))).otherwise(chosen)
    return chosen


def _block(address: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(n_blocks))


def _bits(address: Column) -> Column:
    spread = F.xxhash64(F.lit("bits"), address)
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(spread, 6 * i).bitwiseAND(63).cast("int"))
    return reduce(lambda a, b: a.bitwiseOR(b), [bit(i) for i in range(FILTER_BITS)])


def filter_blocks(n_addresses: int) -> int:
    """Words of a filter for so many addresses."""
    return max(1, -(-n_addresses // BLOCK_ADDRESSES))


def bloom_filter(addresses: DataFrame, n_blocks: int) -> DataFrame:
    """The filter of the one column of ``addresses``: (block, bits), at most ``n_blocks`` rows."""
    address = F.col("address")
    return addresses.toDF("address").groupBy(_block(address, n_blocks).alias("block")).agg(F.bit_or(_bits(address)).alias("bits"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules=RULES, sent_blocks: int = SENT_BLOCKS) -> DataFrame:
    """A verdict for every page: page_id, host, path, rule and verdict, listed.

    Reads ``page_id`` and ``url`` of ``pages`` and the one column of ``listed``, addresses
    to block in any spelling. The longest fitting rule decides (``rule`` names it); without
    one, a page is blocked if its canonical address is listed. A null url or one without
    ``://`` has an empty host and path, fits no rule, is never listed and is allowed.
    Repeated pages are judged row by row; repeats and nulls in the list change nothing.

    The filter grows with the list. With more than ``sent_blocks`` words it is joined by
    block instead of being sent to every executor.
    """
    addresses = settled(listed.toDF("url").select(canonical(F.col("url")).alias("address")).where("address != ''").distinct())
    n_blocks = filter_blocks(addresses.count())
    words = settled(bloom_filter(addresses, n_blocks))
    url = F.col("url")
    seen = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), canonical(url).alias("canonical"))
    seen = seen.withColumn("page_block", _block(F.col("canonical"), n_blocks))
    passed = seen.join(F.broadcast(words) if n_blocks <= sent_blocks else words, F.col("page_block") == F.col("block"), "left")
    own = _bits(F.col("canonical"))
    passed = passed.withColumn("maybe", F.coalesce(F.col("bits").bitwiseAND(own) == own, F.lit(False)))
    # Only pages that may be listed meet the list; the others stay where they are.
    found = passed.where("maybe").join(addresses, F.col("canonical") == F.col("address"), "left").withColumn("listed", F.col("address").isNotNull())
    columns = ("page_id", "host", "path", "listed")
    judged = found.select(*columns).union(passed.where("not maybe").withColumn("listed", F.lit(False)).select(*columns))
    verdict = F.coalesce(rule_for(F.col("host"), F.col("path"), rules, lambda r: r[0]), F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", rule_for(F.col("host"), F.col("path"), rules).cast("string").alias("rule"), verdict.alias("verdict"), "listed")
