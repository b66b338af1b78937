"""Allow and block rules for urls, looked up in Bloom filter cascades.

A cascade answers exactly, for every key of a known universe, whether the key is listed. Its first
filter holds the listed keys, the second the universe's other keys that the first one lets pass, the
third the listed keys that pass the second, and so on until nothing passes wrongly. The filters are
small constants inside the query, so judging a url needs no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 10
PROBES = 4
#: A filter becomes a constant of the query; lists that need more bytes are refused.
MAX_FILTER_BYTES = 16_000_000
#: Only seven bits of each byte are used, so that SQL functions can read a byte as a character.
_BITS = 7


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _slot(key: Column, level: int, probe: int, n_bytes: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level * PROBES + probe), key), F.lit(n_bytes * _BITS))


@dataclass(frozen=True)
class Cascade:
    levels: tuple[bytes, ...]

    def _passes(self, key: Column, level: int) -> Column:
        data, result = self.levels[level], F.lit(True)
        for probe in range(PROBES):
            slot = _slot(key, level, probe, len(data))
            byte = F.ascii(F.substring(F.lit(data), (slot / _BITS).cast("int") + 1, F.lit(1)).cast("string"))
            result &= F.pmod(F.floor(byte / F.pow(F.lit(2.0), F.pmod(slot, F.lit(_BITS)))), F.lit(2)) == 1
        return result

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            listed = F.when(self._passes(key, level), listed).otherwise(level % 2 == 1)
        return listed


def _filter(keys: DataFrame, level: int) -> bytes | None:
    """The bytes of a Bloom filter over ``keys.key``; None without keys."""
    count = keys.count()
    if not count:
        return None
    n_bytes = -(-count * BITS_PER_KEY // _BITS) + 8
    if n_bytes > MAX_FILTER_BYTES:
        raise ValueError(f"{count} keys need a filter of {n_bytes} bytes; at most {MAX_FILTER_BYTES} are allowed")
    slots = keys.select(F.explode(F.array(*(_slot(F.col("key"), level, p, n_bytes) for p in range(PROBES)))).alias("slot"))
    data = bytearray(n_bytes)
    one = F.pow(F.lit(2.0), F.pmod("slot", F.lit(_BITS))).cast("int")
    for at, value in slots.groupBy((F.col("slot") / _BITS).cast("int").alias("at")).agg(F.bit_or(one)).collect():
        data[at] = value
    return bytes(data)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade over two tables with a ``key`` column. Null keys are ignored; repeated keys do no harm.

    Each round keeps only the keys that pass wrongly, a few hundredths of those before.
    """
    inside = listed.where("key is not null").distinct()
    outside = universe.where("key is not null").distinct().join(inside, "key", "left_anti")
    levels: list[bytes] = []
    while (data := _filter(inside, len(levels))) is not None:
        levels.append(data)
        passing = outside.where(Cascade(tuple(levels))._passes(F.col("key"), len(levels) - 1))
        inside, outside = passing, inside
    return Cascade(tuple(levels))


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule that could fit: the host and its parent domains, with each path beginning of a rule's length."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    hosts = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat_ws(".", F.slice(labels, i, n)))
    starts = F.filter(F.array(*(F.when(F.length(path) >= k, F.left(path, F.lit(k))) for k in lengths)), lambda x: x.isNotNull())
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``rule`` (host and the beginning of a path, such as ``example.com/en/``) and
    ``verdict`` (allow or block). A rule fits its host and all subdomains; the longest fitting rule
    decides, and block wins if a rule is listed with both verdicts. Without a fitting rule, ``rule`` is
    null and the verdict is ``default``. Columns of ``pages`` with the added names are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.withColumns({"host": host, "path": path})
    rules = rules.where(F.col("rule").contains("/")).select(F.col("rule").alias("key"), "verdict")
    lengths = sorted(r[0] for r in rules.select(F.length("key") - F.instr("key", "/") + 1).distinct().collect())
    if not lengths:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = _keys(F.col("host"), F.col("path"), lengths)
    universe = parsed.select(F.explode(keys).alias("key")).distinct()
    block, allow = (build_cascade(rules.where(F.col("verdict") == v).select("key"), universe) for v in ("block", "allow"))
    fitting = F.filter(keys, lambda k: block.contains(k) | allow.contains(k))
    longest = F.aggregate(fitting, F.lit(None).cast("string"), lambda best, k: F.when(best.isNull() | (F.length(k) > F.length(best)), k).otherwise(best))
    return parsed.withColumn("rule", longest).withColumn(
        "verdict", F.when(F.col("rule").isNull(), default).when(block.contains(F.col("rule")), "block").otherwise("allow")
    )
