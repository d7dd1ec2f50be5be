"""Names of places in addresses, found by a tagger that learns from known places.

Known names (gazetteer and node keys) are looked up in address history. Each hit says which words of an
address are its name. From these, Spark counts how often each feature of a word (the word itself, its
neighbours, digits, what stands before it) goes with each tag. An address is then tagged by the best sequence of tags
(Viterbi), so names that no list holds are found too, also in addresses without commas."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosift.functions.text import normalize_unicode, title_runs, words

#: Words are before the name, its first, inside it or after it.
BEFORE, FIRST, INSIDE, AFTER = range(4)
FOLLOWS = {BEFORE: (BEFORE, FIRST), FIRST: (INSIDE, AFTER), INSIDE: (INSIDE, AFTER), AFTER: (AFTER,)}
#: Words in a name.
SHORTEST, LONGEST = 2, 8
#: Addresses that the tagger learns from, at most.
SAMPLE = 20_000
#: A feature seen fewer times counts as unknown.
LEAST = 3

_WORD = re.compile(r"[\w/]+")


@dataclass(frozen=True)
class Word:
    start: int
    end: int
    text: str
    apart: bool  #: a comma, line break or closing bracket stands before it


def address_words(address: str) -> list[Word]:
    found, last = [], 0
    for m in _WORD.finditer(address):
        between = address[last : m.start()]
        found.append(Word(m.start(), m.end(), m.group().lower(), any(c in between for c in ",\n)")))
        last = m.end()
    return found


def features(address: list[Word], i: int) -> list[tuple[str, str]]:
    """Kind and value of what is known about a word."""
    word = address[i]
    digits = sum(c.isdigit() for c in word.text)
    shape = "digits" if digits == len(word.text) else "mixed" if digits else "letters"
    return [
        ("word", word.text),
        ("previous", address[i - 1].text if i else ""),
        ("next", address[i + 1].text if i + 1 < len(address) else ""),
        ("shape", f"{shape} {len(word.text) == 5} {word.apart}"),
    ]


@dataclass(frozen=True)
class Tagger:
    """Logarithms of how likely each feature is for each tag, and each tag after another."""

    scores: dict[tuple[str, str], list[float]]
    moves: list[list[float]]

    def name(self, address: str) -> str:
        """The name in an address as it stands there; "" if there is none."""
        found = address_words(address)
        if not found:
            return ""
        best = [0.0 if tag in (BEFORE, FIRST) else -math.inf for tag in range(4)]
        back = []
        for i in range(len(found)):
            if i:
                sources = [max((best[t] + self.moves[t][tag], t) for t in FOLLOWS if tag in FOLLOWS[t]) for tag in range(4)]
                best = [score for score, _ in sources]
                back.append([source for _, source in sources])
            for kind, value in features(found, i):
                known = self.scores.get((kind, value)) or self.scores[kind, ""]
                best = [a + b for a, b in zip(best, known)]
        tag = max(range(4), key=best.__getitem__)
        tags = [tag]
        for sources in reversed(back):
            tag = sources[tag]
            tags.append(tag)
        inside = [word for word, tag in zip(found, reversed(tags)) if tag in (FIRST, INSIDE)]
        if not inside:
            return ""
        start, end = inside[0].start, inside[-1].end
        if address[start:end].count("(") > address[start:end].count(")") and address[end : end + 1] == ")":
            end += 1
        return address[start:end]


def known_names(keys: DataFrame, street_words: Iterable[str]) -> DataFrame:
    """`name`: the different names in some keys, cleaned, without the street that may follow."""
    streets = "|".join(map(re.escape, street_words))
    first = normalize_unicode(F.regexp_extract("key", r"^[^,]*", 0))
    name = F.trim(F.regexp_replace(first, rf"(^| )({streets}) .*$", "")) if streets else first
    return keys.select(name.alias("name")).where(F.size(words("name")).between(SHORTEST, LONGEST)).distinct()


def street_words(keys: DataFrame) -> list[str]:
    """The words that at least one in a hundred keys have right after a comma: at most a hundred."""
    after = F.regexp_extract(normalize_unicode(F.regexp_extract("key", r",\s*(.*)$", 1)), r"^\p{L}+", 0)
    counts = keys.select(after.alias("word")).where("word <> ''").groupBy("word").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return sorted(r["word"] for r in counts.where(F.col("count") * 100 >= total).collect())


def labelled(history: DataFrame, names: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """`address`, `at` and `n`: the longest known name in an address, as place and number of words.

    `n` is 0 where no word begins any known name. Other addresses may hold an unknown name and are
    left out. The sample is the `sample` different addresses with the smallest hashes."""
    addresses = history.where(F.col("address").isNotNull()).select("address").distinct().orderBy(F.xxhash64("address"), "address").limit(sample)
    split = addresses.select("address", words(normalize_unicode("address")).alias("w"))
    starts = split.select("address", "w", F.explode(F.sequence(F.lit(0), F.greatest(F.size("w") - 1, F.lit(0)))).alias("at"))
    phrases = starts.select("address", "at", F.explode(F.sequence(F.lit(SHORTEST), F.lit(LONGEST))).alias("n"), "w").where("at + n <= size(w)")
    phrases = phrases.select("address", "at", "n", F.array_join(F.slice("w", F.col("at") + 1, F.col("n")), " ").alias("name"))
    found = phrases.join(names, "name").groupBy("address").agg(F.max_by(F.struct("at", "n"), F.struct("n", -F.col("at"))).alias("best"))
    begins = names.select(F.element_at(words("name"), 1).alias("word")).distinct()
    maybe = split.select("address", F.explode("w").alias("word")).join(begins, "word").select("address")
    none = addresses.join(maybe.distinct(), "address", "left_anti").select("address", F.lit(0).alias("at"), F.lit(0).alias("n"))
    return found.select("address", "best.at", "best.n").unionAll(none)


def train(examples: DataFrame) -> Tagger:
    """Learn from rows of `address`, `at` and `n`. What is collected is bounded by their number."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple[str, str, int], int] = defaultdict(int)
            for address, at, n in batch.itertuples(index=False):
                found, previous = address_words(address), None
                for i in range(len(found)):
                    tag = BEFORE if not n or i < at else FIRST if i == at else INSIDE if i < at + n else AFTER
                    for kind, value in features(found, i):
                        seen[kind, value, tag] += 1
                    if previous is not None:
                        seen["tag", str(previous), tag] += 1
                    previous = tag
            yield pd.DataFrame([(*key, times) for key, times in seen.items()], columns=["kind", "value", "tag", "times"])

    rows = examples.select("address", "at", "n").mapInPandas(count, "kind string, value string, tag int, times long")
    counts: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0] * 4)
    for row in rows.groupBy("kind", "value", "tag").agg(F.sum("times").alias("times")).collect():
        counts[row["kind"], row["value"]][row["tag"]] = row["times"]

    def smoothed(of: list[int], totals: list[int], size: int) -> list[float]:
        return [math.log((n + 0.1) / (total + 0.1 * size)) for n, total in zip(of, totals)]

    scores = {}
    for kind in ("word", "previous", "next", "shape"):
        mine = {value: n for (k, value), n in counts.items() if k == kind}
        common = {value: n for value, n in mine.items() if sum(n) >= LEAST}
        rare = [sum(n[tag] for value, n in mine.items() if value not in common) for tag in range(4)]
        totals = [sum(n[tag] for n in mine.values()) for tag in range(4)]
        scores |= {(kind, value): smoothed(n, totals, len(common) + 1) for value, n in common.items() if value}
        scores[kind, ""] = smoothed(common.get("", rare) if kind == "shape" else rare, totals, len(common) + 1)
    moves = [smoothed(counts["tag", str(tag)], [sum(counts["tag", str(tag)])] * 4, 4) for tag in range(4)]
    return Tagger(scores, moves)


def learn_names(history: DataFrame, keys: DataFrame, sample: int = SAMPLE) -> Tagger:
    """A tagger from address history and the `key` column of known places."""
    return train(labelled(history, known_names(keys, street_words(keys)), sample))


def tagged_name(address: Column | str, tagger: Tagger) -> Column:
    """The name in each address with its runs of letters capitalised; "" if there is none."""

    @F.pandas_udf("string")
    def find(addresses: pd.Series) -> pd.Series:
        return addresses.map(lambda a: tagger.name(a) if a else "")

    return title_runs(find(address))
