"""Language of whole texts, told in two steps.

First the language family, by logistic regression; then the language, by
linear support vector machines that each tell two languages of that family
apart. Related languages share most of their letter groups, so a machine that
only ever sees those two can lean on the few that differ. Features are the
frequencies of one to three adjoining letters, word borders included, hashed
into a fixed number of columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.text import kept_in_worker, per_text, small_batches, text_or_empty

#: Columns that letter groups are hashed into.
COLUMNS = 4096
UNKNOWN = "und"

#: Languages (ISO 639-1) by family. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "celtic": "ga gd cy br",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk",
    "semitic": "ar he mt am",
    "indo-iranian": "hi ur bn pa gu mr ne si fa ku ps tg",
    "dravidian": "ta te kn ml",
    "austronesian": "id ms tl jv su mg",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def _letter_table() -> np.ndarray:
    """For each code point its small letter, or 0 where it isn't a letter."""
    small = (c.lower() for c in map(chr, range(0x110000)))
    return np.fromiter((ord(s[0]) if s[0].isalpha() else 0 for s in small), np.uint32, 0x110000)


def features(text: str) -> np.ndarray | None:
    """Square roots of letter-group frequencies, a vector of length one; None without letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    c = kept_in_worker("letters", _letter_table)[codes]
    c = c[(c > 0) | (np.append(1, c[:-1]) > 0)]
    if not c.any():
        return None
    c = np.concatenate(([0], c, [0])).astype(np.uint32)
    one, two, three = c * np.uint32(0x9E3779B1), c * np.uint32(0x85EBCA77), c * np.uint32(0xC2B2AE3D)
    pair = one[:-1] + (two[1:] ^ np.uint32(0x5BD1E995))
    groups = np.concatenate((one[1:-1], pair, (pair[:-1] ^ (pair[:-1] >> np.uint32(15))) + three[2:]))
    groups = (groups ^ (groups >> np.uint32(13))) * np.uint32(0x27D4EB2F) >> np.uint32(20)
    counts = np.bincount(groups, minlength=COLUMNS)
    return np.sqrt(counts / len(groups))


@dataclass
class LanguageModel:
    """Weights of the family step and of each pair of languages within a family."""

    families: dict[str, list[str]]
    family_weights: np.ndarray | None = None
    family_offsets: np.ndarray | None = None
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)
    profiles: dict[str, np.ndarray] = field(default_factory=dict)

    def predict(self, text: str) -> tuple[str, float, float]:
        """Language, how sure that is among the learned ones, and how like that language the text is at all."""
        x = features(text)
        if x is None or not self.families:
            return UNKNOWN, 0.0, 0.0
        names, sure = list(self.families), 1.0
        family = names[0]
        if self.family_weights is not None:
            z = self.family_weights @ x + self.family_offsets
            p = np.exp(z - z.max())
            family, sure = names[int(p.argmax())], float(p.max() / p.sum())
        languages = self.families[family]
        wins, trust = dict.fromkeys(languages, 0), dict.fromkeys(languages, 0.0)
        for a, b in combinations(languages, 2):
            weights, offset = self.pairs[a, b]
            # The second of the two is the positive class.
            second = 1 / (1 + np.exp(-4 * float(weights @ x + offset)))
            wins[b if second > 0.5 else a] += 1
            trust[a] += 1 - second
            trust[b] += second
        best = max(languages, key=lambda name: (wins[name], trust[name], name))
        score = sure * (trust[best] / (len(languages) - 1) if len(languages) > 1 else 1.0)
        return best, float(score), float(self.profiles[best] @ x)


def learn_languages(docs: DataFrame, per_language: int = 500, key: str = "doc_id", text: str = "text",
                    lang: str = "lang") -> LanguageModel:
    """Learn from texts with a language code.

    Takes about `per_language` documents of each language, chosen by a hash
    of the key and read whole. Documents without code or letters are left out.
    """
    known = docs.where(F.col(lang).isNotNull()).select(F.col(key).alias("key"), F.col(lang).alias("lang"),
                                                       text_or_empty(text).alias("text"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel({})
    share = F.lit(0.0)
    for name, many in counts.items():
        share = F.when(F.col("lang") == name, F.lit(per_language / many)).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64(F.col("key").cast("string")), F.lit(1_000_000)) < share * 1_000_000)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in small_batches(frames):
            found = [features(t) for t in rows["text"]]
            keep = [x is not None for x in found]
            yield pd.DataFrame({"lang": rows["lang"][keep], "x": [x for x in found if x is not None]})

    # One vector of a fixed length for each of the few documents drawn.
    sample = drawn.select("lang", "text").mapInPandas(run, "lang string, x array<double>").select(
        "lang", array_to_vector("x").alias("features")).coalesce(8).cache()
    try:
        families: dict[str, list[str]] = {}
        profiles = sample.groupBy("lang").agg(Summarizer.mean(F.col("features")).alias("mean")).collect()
        means = {r["lang"]: r["mean"].toArray() for r in profiles}
        for name in sorted(means):
            families.setdefault(_FAMILY_OF.get(name, name), []).append(name)
        model = LanguageModel(families, profiles={name: m / np.linalg.norm(m) for name, m in means.items()})
        if len(families) > 1:
            number = F.lit(0.0)
            for k, languages in enumerate(families.values()):
                number = F.when(F.col("lang").isin(languages), F.lit(float(k))).otherwise(number)
            fit = LogisticRegression(family="multinomial", regParam=1e-4, standardization=False, maxIter=40).fit(
                sample.select("features", number.alias("label")))
            model.family_weights, model.family_offsets = fit.coefficientMatrix.toArray(), fit.interceptVector.toArray()
        for languages in families.values():
            for a, b in combinations(languages, 2):
                two = sample.where(F.col("lang").isin(a, b))
                fit = LinearSVC(regParam=1e-4, standardization=False, maxIter=40).fit(
                    two.select("features", (F.col("lang") == b).cast("double").alias("label")))
                model.pairs[a, b] = fit.coefficients.toArray(), fit.intercept
        return model
    finally:
        sample.unpersist()


def predicted_language(model: LanguageModel, text: str = "text") -> Column:
    """(lang string, score double, likeness double, both from 0 to 1) of each row's text, read whole.

    `lang` is one of the learned codes, or `und` with zeros for a text that is
    null or has no letter. `likeness` compares the text's letter groups with
    those of the language; it is low for junk and for languages never learned.
    """
    return per_text(lambda: lambda texts: map(model.predict, texts), "struct<lang:string,score:double,likeness:double>")(
        text_or_empty(text))
