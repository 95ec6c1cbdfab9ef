"""URL filtering with explicit rules, falling back to naive Bayes on the words in the host and path.

Hosts and paths often concatenate words, as in ``cheappills``, so they are first segmented with a unigram
lexicon (Viterbi). The lexicon and the classifier are both fitted on all rows. Each keeps only entries with
a relative frequency of at least 1 / MAX_ENTRIES, which bounds its size to MAX_ENTRIES.
"""

import math
import re
import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    length,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_extract_all,
    split,
    translate,
    when,
)
from pyspark.sql.types import ArrayType

from clickmill.llm import kernels, model_files
from clickmill.runtime import materialize
from clickmill.schemas import DOUBLE, STRING, record

ALLOW, BLOCK = "allow", "block"
MAX_ENTRIES = 1 << 20
MAX_WORD_LENGTH = 24

# Words that flag a host as unwanted when no labels are available: advertising, gambling, drugs, sex and scams.
SEED_WORDS = (
    *(
        "ads",
        "adserver",
        "popunder",
        "betting",
        "bets",
        "casino",
        "jackpot",
        "poker",
        "pills",
        "steroids",
    ),
    *("adult", "escort", "porn", "xxx", "malware", "phishing", "spam", "warez"),
)

_WORD_PATTERN = "[a-z]+"
_SEED_SHARE = 1e-4
_NAME_CACHE_SIZE = 1 << 16


class Rule(NamedTuple):
    """An allow or block rule that matches a host, including its subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, text: str) -> "Rule":
        """The rule that is written like ``block:example.org/es/`` or ``allow:org``."""
        match = re.fullmatch(f"({ALLOW}|{BLOCK}):([^/]+)(/.*)?", text)
        if not match:
            raise ValueError(
                f"{text!r} is not of the form {ALLOW}:HOST/PATH or {BLOCK}:HOST/PATH"
            )
        return cls(match[1], match[2].lower(), match[3] or "/")


@dataclass(frozen=True)
class Lexicon:
    """Unigram log probabilities. Unknown words score below all known words, with a tenfold penalty per letter."""

    log_chances: dict[str, float]
    log_rarest: float
    _segmented: dict[str, tuple[str, ...]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def segment(self, text: str) -> tuple[str, ...]:
        """Return the most probable word segmentation of a run of letters. Ties favour the longer last word."""
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            lengths = range(1, min(end, MAX_WORD_LENGTH) + 1)
            best.append(
                max(
                    (best[end - n][0] + self.log_chance(text[end - n : end]), n)
                    for n in lengths
                )
            )
        words, end = [], len(text)
        while end:
            words.append(text[end - best[end][1] : end])
            end -= best[end][1]
        return tuple(reversed(words))

    def log_chance(self, word: str) -> float:
        """Return the log probability of a word, with a length-based fallback for out-of-vocabulary words."""
        return self.log_chances.get(word, self.log_rarest - len(word) * math.log(10))

    def words_of(self, url: str) -> tuple[list[str], list[str]]:
        """Segment a ``host/path`` string into host words and path words."""
        host, _, path = url.lower().partition("/")
        return self._segment_all(host), self._segment_all(path)

    def _segment_all(self, text: str) -> list[str]:
        return [
            word
            for token in re.findall(_WORD_PATTERN, text)
            for word in self._segment_once(token)
        ]

    def _segment_once(self, token: str) -> tuple[str, ...]:
        if token not in self._segmented:
            if len(self._segmented) >= _NAME_CACHE_SIZE:
                self._segmented.clear()
            self._segmented[token] = self.segment(token)
        return self._segmented[token]


@dataclass(frozen=True)
class Classifier:
    """Multinomial naive Bayes: the log odds of blocking are ``prior`` plus the ``weights`` of a URL's words."""

    lexicon: Lexicon
    prior: float
    weights: dict[str, float]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier and its lexicon to a new folder."""
        lexicon = [self.lexicon.log_chances, self.lexicon.log_rarest]
        model_files.save(
            spark,
            folder,
            {"lexicon": lexicon, "prior": self.prior, "weights": self.weights},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        """Load a classifier written by ``save``."""
        saved = model_files.load(spark, folder)
        return cls(Lexicon(*saved["lexicon"]), saved["prior"], saved["weights"])


def host(url_col: str = "url") -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``. Empty if absent."""
    return translate(
        _extract_url_part(url_col, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url_col: str = "url") -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``. Empty if absent."""
    return _extract_url_part(url_col, 2)


def learn_lexicon(
    df: DataFrame, text: Column, seed_words: Collection[str] = SEED_WORDS
) -> Lexicon:
    """Fit a lexicon on the words in ``text``, such as page titles. ``seed_words`` are included even if unseen."""
    words = df.select(
        explode(regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)).alias("word")
    )
    counts = materialize(
        words.filter(length("word") <= MAX_WORD_LENGTH).groupBy("word").count()
    )
    total = counts.agg(F.sum("count")).first()[0] or 1
    frequent = counts.filter(col("count") >= total / MAX_ENTRIES).toArrow().to_pydict()
    probs = {
        word: count / total for word, count in zip(frequent["word"], frequent["count"])
    }
    probs |= {word: max(probs.get(word, 0), _SEED_SHARE) for word in seed_words}
    return Lexicon(
        {word: math.log(prob) for word, prob in probs.items()}, -math.log(MAX_ENTRIES)
    )


def with_url_words(pages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``host_words`` and ``path_words`` for each ``url``. Both are empty if the URL is null or has no host."""
    broadcast_lexicon = pages.sparkSession.sparkContext.broadcast(lexicon)

    def segment_urls(urls: pa.Array) -> kernels.Columns:
        host_words, path_words = zip(
            *map(broadcast_lexicon.value.words_of, urls.to_pylist())
        )
        return {"host_words": host_words, "path_words": path_words}

    schema = record(host_words=ArrayType(STRING), path_words=ArrayType(STRING))
    return kernels.with_kernel_columns(pages, segment_urls, _host_and_path(), schema)


def has_seed_word(seed_words: Collection[str] = SEED_WORDS) -> Column:
    """Flag hosts containing a seed word, as a weak label from which ``train`` also learns co-occurring words."""
    return arrays_overlap("host_words", lit(list(seed_words)))


def train(pages: DataFrame, lexicon: Lexicon, is_unwanted: Column) -> Classifier:
    """Train on ``url`` with the label ``is_unwanted``, which may reference columns added by ``with_url_words``.

    Null labels are ignored. If either class has no words, the classifier allows everything.
    """
    labelled = with_url_words(pages, lexicon).select(
        is_unwanted.alias("unwanted"), "host_words", "path_words"
    )
    # Add an empty-string sentinel to every URL so the same aggregation also gives the class sizes.
    word = explode(concat("host_words", "path_words", array(lit(""))))
    words = labelled.select("unwanted", word.alias("word")).filter(
        length("word") <= MAX_WORD_LENGTH
    )
    count_exprs = (
        count_if("unwanted").alias("blocked"),
        count_if(~col("unwanted")).alias("allowed"),
    )
    counts = materialize(words.groupBy("word").agg(*count_exprs))
    totals = {
        row[0]: row[1:]
        for row in counts.groupBy(col("word") == "").sum("blocked", "allowed").collect()
    }
    (blocked_urls, allowed_urls), (blocked_words, allowed_words) = totals.get(
        True, (0, 0)
    ), totals.get(False, (0, 0))
    if not blocked_words or not allowed_words:
        return Classifier(lexicon, 0.0, {})

    # Smooth towards the pooled word frequencies. Unlike additive smoothing, this never favours the minority class.
    pooled = (col("blocked") + col("allowed")) / (blocked_words + allowed_words)
    weight = log(
        (9 * col("blocked") / blocked_words + pooled)
        / (9 * col("allowed") / allowed_words + pooled)
    )
    weights = (
        counts.filter((col("word") != "") & (pooled >= 1 / MAX_ENTRIES))
        .select("word", weight)
        .toArrow()
    )
    return Classifier(
        lexicon,
        math.log(blocked_urls / allowed_urls),
        dict(zip(*weights.to_pydict().values())),
    )


def train_from_seeds(
    pages: DataFrame, seed_words: Collection[str] = SEED_WORDS
) -> Classifier:
    """Train on the ``url`` and ``html`` of unlabelled pages, labelling hosts that contain a seed word as unwanted.

    The lexicon is fitted only on text with explicit word boundaries: titles and hyphenated host and path segments.
    """
    title = regexp_extract("html", "(?i)<title[^<>]*>([^<]*)", 1)
    hyphenated = F.filter(
        split(_host_and_path(), "[./]"), lambda segment: segment.contains("-")
    )
    lexicon = learn_lexicon(pages, concat_ws(" ", title, hyphenated), seed_words)
    return train(pages.select("url"), lexicon, has_seed_word(seed_words))


def classify_urls(
    pages: DataFrame, classifier: Classifier, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, the classifier's ``log_odds`` of blocking, the matching ``rule``, and the ``verdict``.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is null and positive
    log odds block the URL. URLs that are null, empty or missing ``://`` have no words and get the majority class.
    Rows are classified independently, without a shuffle. Other columns pass through unless their names collide.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(classifier)

    def score_urls(urls: pa.Array) -> kernels.Columns:
        model = broadcast_model.value
        url_words = (
            host_words + path_words
            for host_words, path_words in map(model.lexicon.words_of, urls.to_pylist())
        )
        return {
            "log_odds": [
                model.prior + sum(model.weights.get(word, 0) for word in words)
                for words in url_words
            ]
        }

    scored = kernels.with_kernel_columns(
        pages, score_urls, _host_and_path(), record(log_odds=DOUBLE)
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_names = (
        when(_matches_rule(rule), rule.host + rule.path) for rule in sorted_rules
    )
    verdicts = (when(_matches_rule(rule), rule.verdict) for rule in sorted_rules)
    return scored.withColumns({"host": host(), "path": path()}).withColumns(
        {
            "rule": coalesce(*rule_names, lit(None).cast("string")),
            "verdict": coalesce(
                *verdicts, when(col("log_odds") > 0, BLOCK).otherwise(ALLOW)
            ),
        }
    )


def _extract_url_part(url_col: str, group: int) -> Column:
    return regexp_extract(coalesce(url_col, lit("")), "://([^/?#]*)([^?#]*)", group)


def _host_and_path() -> Column:
    return concat(host(), path())


def _matches_rule(rule: Rule) -> Column:
    return concat(lit("."), "host").endswith(f".{rule.host}") & col("path").startswith(
        rule.path
    )
