"""Allowing and blocking web addresses by a list of rules.

A rule is a host and the start of a path, such as `example.com/ads/`; it holds
for the host and all its subdomains.  The list becomes one file: the rules'
64-bit digests in order, then the rules themselves.  Every executor gets the
file once and maps it into memory, so that all its workers share the pages.
Addresses are looked up by binary search over the digests, many at a time, and
a hit only counts if the stored rule is equal letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.session import work_dir

HOST_ONLY = -1  # value of a host that is listed because some rule with a path belongs to it
LARGEST_LIST = 1 << 30  # bytes of one list; every executor keeps a copy on disk


class DigestArray:
    """Strings with a number each, found by digest; `data` is what `pack` has made."""

    def __init__(self, data: np.ndarray):
        count = int(data[:8].view(np.int64)[0])
        numbers = data[8 : 8 * (3 * count + 2)]
        self.digests = numbers[: 8 * count].view(np.uint64)
        self.values = numbers[8 * count : 16 * count].view(np.int64)
        self.ends = numbers[16 * count :].view(np.int64)
        self.text = data[8 * (3 * count + 2) :]

    @staticmethod
    def pack(values: dict[bytes, int], digest=xxhash.xxh64_intdigest) -> bytes:
        """Count, digests in ascending order, values, ends of the strings, and the strings."""
        order = sorted((digest(s), s) for s in values)
        strings = [s for _, s in order]
        parts = [
            np.array([len(order)], np.int64),
            np.array([d for d, _ in order], np.uint64),
            np.array([values[s] for s in strings], np.int64),
            np.cumsum([0, *map(len, strings)], dtype=np.int64),
        ]
        return b"".join([*(p.tobytes() for p in parts), *strings])

    def find(self, strings: list[bytes], digest=xxhash.xxh64_intdigest) -> dict[bytes, int]:
        """The numbers of those strings that the array holds."""
        asked = np.array([digest(s) for s in strings], np.uint64)
        at = np.searchsorted(self.digests, asked)
        past = np.searchsorted(self.digests, asked, side="right")
        found = {}
        for i in np.flatnonzero(past > at).tolist():
            for place in range(at[i], past[i]):  # more than one only where digests collide
                if self.text[self.ends[place] : self.ends[place + 1]].tobytes() == strings[i]:
                    found[strings[i]] = int(self.values[place])
        return found


@lru_cache(maxsize=4)
def _mapped(name: str) -> DigestArray:
    return DigestArray(np.memmap(SparkFiles.get(name), np.uint8, mode="r"))


def host_suffixes(host: bytes) -> list[bytes]:
    """The host and every domain above it, longest first."""
    labels = host.split(b".")
    return [b".".join(labels[i:]) for i in range(len(labels))]


def fitting_rules(
    rules: DigestArray, hosts: list[bytes], paths: list[bytes], path_lengths: list[int]
) -> Iterator[tuple[bytes, int] | None]:
    """For each address the longest rule that fits and its number, or None; of equally long ones the longer host."""
    suffixes = {host: host_suffixes(host) for host in set(hosts)}
    listed = rules.find(list({s for some in suffixes.values() for s in some}))
    suffixes = {host: [s for s in some if s in listed] for host, some in suffixes.items()}
    tried = [
        [s + path[:n] for s in suffixes[host] for n in path_lengths if n <= len(path)] for host, path in zip(hosts, paths)
    ]
    known = rules.find(list({rule for some in tried for rule in some}))
    for some in tried:
        fit = [rule for rule in some if known.get(rule, HOST_ONLY) != HOST_ONLY]
        best = max(fit, key=len, default=None)
        yield None if best is None else (best, known[best])


def _shared_file(spark: SparkSession, data: bytes) -> str:
    """Put the bytes where every executor fetches them once; returns the file's name there."""
    name = f"url-rules-{xxhash.xxh3_128_hexdigest(data)}"
    if any(known.endswith(name) for known in spark.sparkContext.listFiles):
        return name
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark, 'url-rules')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    for at in range(0, len(data), 1 << 24):
        out.write(bytearray(data[at : at + (1 << 24)]))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]],
    otherwise: str = "allow",
    url: str = "url",
    key: str = "page_id",
) -> DataFrame:
    """(key, host, path, rule, verdict) for every row.

    `rules` are pairs like ("example.com/ads/", "block"), at most a gigabyte of
    them.  The host lies between the first '://' and the next '/', '?' or '#',
    letters A-Z lowered; the path follows up to '?' or '#'.  Both are empty for
    a null address or one without '://'.  Of the rules that fit, the longest
    decides (of equally long ones, that with the longer host); where none fits,
    `rule` is null and the verdict is `otherwise`.  Repeated rows are judged
    each; an empty table gives an empty one; other columns are ignored.
    """
    spark = pages.sparkSession
    verdicts: dict[bytes, str] = {}
    hosts, path_lengths = set(), set()
    for pattern, verdict in rules:
        host, slash, path = pattern.partition("/")
        host, path = host.translate(_LOWER).encode(), (slash + path).encode()
        if verdicts.setdefault(host + path, verdict) != verdict:
            raise ValueError(f"two verdicts for {pattern!r}")
        hosts.add(host)
        path_lengths.add(len(path))
    names = sorted({*verdicts.values()})
    data = DigestArray.pack({h: HOST_ONLY for h in hosts} | {rule: names.index(v) for rule, v in verdicts.items()})
    if len(data) > LARGEST_LIST:
        raise ValueError("the list of rules is larger than a gigabyte")
    file, lengths = _shared_file(spark, data), sorted(path_lengths)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            host, path = (batch.column(i).cast(pa.binary()).to_pylist() for i in (1, 2))
            best = list(fitting_rules(_mapped(file), host, path, lengths))
            rule = pa.array([b and b[0].decode() for b in best], pa.string())
            verdict = pa.array([names[b[1]] if b else otherwise for b in best], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], ["key", "host", "path", "rule", "verdict"])

    address = F.coalesce(F.col(url), F.lit(""))
    host, path = (F.regexp_extract(address, r"://([^/?#]*)([^?#]*)", i) for i in (1, 2))
    rows = pages.select(
        F.col(key).alias("key"), F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"), path.alias("path")
    )
    kind = rows.schema["key"].dataType.simpleString()
    judged = rows.mapInArrow(judge, f"key {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("key", key)


_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
