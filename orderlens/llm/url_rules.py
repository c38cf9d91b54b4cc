"""URL filtering with glob rules that run side by side as bits of one automaton.

All globs are packed into the bits of a few 64-bit words. Reading one character
of a URL moves every rule one step with a shift and two masks (Shift-And), so the
cost of a URL hardly depends on the number of rules. A task advances all URLs of a
batch together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.word_hashing import text_buffer, text_slices


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host, its subdomains and all paths that start with ``path``."""
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        return [f"{self.host}{self.path}**", f"*.{self.host}{self.path}**"]


SITE_RULES = (HostRule("allow", "com"), HostRule("block", "example.com", "/en/"),
              HostRule("allow", "www.example.com", "/en/"), HostRule("block", "net", "/es/"),
              HostRule("block", "net", "/fr/"))
#: Hosts that are blocked where no rule decides.
BLOCKED_HOSTS = ("*spam*", "*adult*", "*casino*", "*malware*")


@tables.beside_other_columns("page_id", "url")
def filter_urls(pages: DataFrame, rules: tuple[HostRule, ...] = SITE_RULES,
                blocked_hosts: tuple[str, ...] = BLOCKED_HOSTS) -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` and the ``verdict`` (allow or block).

    The host lies between the first ``://`` and the next ``/``, ``?``, ``#`` or
    the end, with A-Z lower-cased; the path goes on to ``?``, ``#`` or the end. A
    null URL or one without ``://`` has an empty host and path. The longest
    fitting rule decides, the earlier one of equally long ones. Where none fits,
    ``rule`` is null and the host is blocked if it fits one of ``blocked_hosts``.
    """
    pages, _ = tables.with_result_columns(pages, "host string, path string, rule string, verdict string")
    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    split = pages.withColumns({"host": F.translate(F.regexp_extract(url, address, 1), upper, upper.lower()),
                               "path": F.regexp_extract(url, address, 2)})
    _, schema = tables.with_result_columns(split, "rule string, verdict string")
    ordered = sorted(rules, key=lambda rule: -len(rule.name))
    globs = [(glob, rule.name, rule.verdict) for rule in ordered for glob in rule.globs()]
    globs += [(f"{host}/**", None, "block") for host in blocked_hosts] + [(host, None, "block") for host in blocked_hosts]
    names, verdicts = [name for _, name, _ in globs] + [None], [verdict for *_, verdict in globs] + ["allow"]
    automaton = GlobAutomaton([glob for glob, *_ in globs])
    host, path = split.columns.index("host"), split.columns.index("path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = automaton.first_match(batch.column(host), batch.column(path)).tolist()
            yield tables.named(tables.append_columns(batch, pa.array([names[i] for i in first], pa.string()),
                                                     pa.array([verdicts[i] for i in first], pa.string())), schema)

    return split.mapInArrow(run, schema)


class GlobAutomaton:
    """Glob patterns over whole strings: ``*`` is any run without ``/``, ``**`` any run at all.

    A pattern has one bit for its start and one for each literal byte. A wildcard
    keeps the bit before it alive for every byte that the wildcard takes.
    """

    def __init__(self, patterns: list[str]):
        self.patterns = patterns
        states = [self._states(pattern) for pattern in patterns]
        bits = sum(len(s) for s in states)
        self.words = -(-bits // 64) or 1
        step, stay = (np.zeros((256, 64 * self.words), bool) for _ in range(2))
        start = np.zeros(64 * self.words, bool)
        self.ends, at = [], 0
        for pattern in states:
            start[at] = True
            for literal, wildcard in pattern:
                if literal is not None:
                    step[literal, at] = True
                if wildcard:
                    stay[:, at] = True
                    stay[ord("/"), at] = wildcard == "**"
                at += 1
            self.ends.append(at - 1)
        self.start, self.step, self.stay = (self._pack(flags) for flags in (start, step, stay))

    @staticmethod
    def _states(pattern: str) -> list[list]:
        """For the start and each literal byte: that byte, and the wildcard after it."""
        states: list[list] = [[None, ""]]
        for byte in pattern.encode():
            if byte == ord("*"):
                states[-1][1] = (states[-1][1] + "*")[:2]
            else:
                states.append([byte, ""])
        return states

    def _pack(self, flags: np.ndarray) -> np.ndarray:
        return np.packbits(flags, axis=-1, bitorder="little").view("<u8")

    def first_match(self, *parts: pa.Array) -> np.ndarray:
        """For each string, joined from its parts, the first pattern that fits, or their number where none does."""
        import pyarrow.compute as pc
        strings = pc.binary_join_element_wise(*parts, "")
        found = np.full(len(strings), len(self.patterns))
        for low, high in text_slices(strings, 1 << 20):
            data, offsets = text_buffer(strings.slice(low, high - low))
            lengths = np.diff(offsets)
            order = np.argsort(-lengths, kind="stable")
            begin, lengths = offsets[:-1][order], lengths[order]
            state = np.tile(self.start, (len(order), 1))
            active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
            for place, count in enumerate(active):  # strings longer than ``place``
                byte, now = data[begin[:count] + place], state[:count]
                moved = now << np.uint64(1)
                moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
                state[:count] = (moved & self.step[byte]) | (now & self.stay[byte])
            for pattern in range(len(self.patterns) - 1, -1, -1):
                word, bit = divmod(self.ends[pattern], 64)
                fits = (state[:, word] >> np.uint64(bit)) & np.uint64(1) == 1
                found[low + order[fits]] = pattern
        return found


def url_report(spark, folder: str) -> DataFrame:
    """The verdict on the URL of every page of ``<folder>/pages.parquet``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
