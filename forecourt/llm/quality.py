"""Quality rules for documents and for the hosts that they come from, in built-in functions only.

Each text is held against named rules. Failures are then counted per host and shrunk towards a beta
prior that is fitted to all hosts, so that a few bad pages do not condemn a small host while a large
host is judged on its own record. A document stays if it passes the rules and its host does too.

A null or empty text has no words and fails. A document without a host is judged by its own text
alone. Repeated rows are judged alike and each counts for its host. Texts are read whole.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.expressions import NOT_SPACE, let, words
from forecourt.llm.frames import skew_safe_left_join, restore_columns, stash_columns
from forecourt.session import materialize

SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 5

# The prior weighs as much as this many documents at least and at most. The upper end is reached when
# hosts differ by no more than chance.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Limits on a text, as percentages of its words or lines, and on a host's shrunk failure rate."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_stutter_percent: int = 40
    max_symbol_percent: int = 25
    max_duplicate_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 20)
    max_host_failure_rate: float = 0.5

    def failed(self) -> Column:
        """The names of the rules that a row of signals breaks."""
        n_words = F.col("n_words")
        shortest, longest = self.mean_word_length
        broken = {
            "too_few_words": n_words < self.min_words,
            "repeated_passages": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "stutter": 100 * F.col("n_stutter_words")
            > self.max_stutter_percent * n_words,
            "symbols": 100 * F.col("n_symbols") > self.max_symbol_percent * n_words,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_line_percent * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                shortest * n_words, longest * n_words
            ),
        }
        return F.array_compact(
            F.array(*(F.when(test, name) for name, test in broken.items()))
        )


def _repeated_window_starts(windows: Column) -> Column:
    """The places, in order, of the windows that occur more than once. Sorting brings equal ones together."""

    def with_twin(ordered: Column) -> Column:
        def is_twin(own: Column, place: Column) -> Column:
            return own["text"] == F.get(ordered, place)["text"]

        return F.filter(
            ordered, lambda own, i: is_twin(own, i - 1) | is_twin(own, i + 1)
        )

    placed = F.transform(
        windows, lambda text, i: F.struct(text.alias("text"), i.alias("place"))
    )
    return F.sort_array(let(F.sort_array(placed), with_twin)["place"])


def _count_repeated_words(tokens: Column) -> Column:
    """How many words lie in a window that the text holds twice or more."""

    def covered(starts: Column) -> Column:
        # `least` skips the null that follows the last window.
        steps = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(windows: Column) -> Column:
        any_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            any_repeat, let(_repeated_window_starts(windows), covered)
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(tokens) - WINDOW_WORDS)
    all_windows = F.transform(
        starts,
        lambda i: F.concat_ws(" ", *(tokens[i + k] for k in range(WINDOW_WORDS))),
    )
    return F.when(F.size(tokens) > WINDOW_WORDS, let(all_windows, count)).otherwise(0)


def text_signals(text: Column) -> Column:
    """A struct of the counts that the rules read.

    `word_chars` counts code points in words, `n_lines` the lines with a word, `n_dup_lines` those of
    them that equal an earlier one, and `n_stutter_words` the words that equal the word before.
    """
    text = F.coalesce(text, F.lit(""))

    def counts(tokens: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_stutter_words": F.size(
                F.filter(tokens, lambda word, i: word == F.get(tokens, i - 1))
            ),
        }
        return F.struct(
            *(signal.cast("long").alias(name) for name, signal in signals.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return let(
        words(text),
        lambda tokens: let(worded_lines, lambda lines: counts(tokens, lines)),
    )


def extract_host(origin: Column) -> Column:
    """The lower-case domain of a URL, without `www.`. Any other value, such as a source's name, stands for itself."""
    domain = F.regexp_extract(
        F.lower(origin), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1
    )
    return F.coalesce(F.nullif(domain, F.lit("")), origin)


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Alpha and beta of the hosts' failure rates, by the method of moments for samples of unequal size."""
    size = F.col("n_documents").cast("double")
    failures = F.col("n_failed").cast("double")
    n_hosts, total, failed, squared_sizes, squared_rates = hosts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size * size),
        F.sum(failures * failures / size),
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean = failed / total
    chance = mean * (1 - mean)
    # The spread between hosts beyond what chance gives, and that spread if every host were all good or all bad.
    excess = squared_rates - total * mean**2 - chance * (n_hosts - 1)
    utmost = chance * (total - squared_sizes / total - (n_hosts - 1))
    weakest, strongest = _PRIOR_STRENGTH
    strength = (
        min(max(utmost / excess - 1, weakest), strongest)
        if min(excess, utmost) > 1e-9
        else strongest
    )
    return mean * strength, (1 - mean) * strength


def assess_hosts(checked: DataFrame, max_failure_rate: float) -> DataFrame:
    """One row per `host` of documents with `failed_rules`: its shrunk `host_failure_rate` and `host_rejected`."""
    hosts = materialize(
        checked.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_documents") + alpha + beta)
    return hosts.select(
        "host",
        rate.alias("host_failure_rate"),
        (rate > max_failure_rate).alias("host_rejected"),
    )


def _input_columns(origin: str) -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id"),
        "host": extract_host(F.col(origin)),
        "signals": text_signals(F.col("text")),
    }


def _apply_quality_rules(work: DataFrame, rules: QualityRules) -> DataFrame:
    """Signals are stored, since they are costly and both the host counts and the result read them."""
    checked = materialize(
        work.select("*", "signals.*")
        .drop("signals")
        .withColumn("failed_rules", rules.failed())
    )
    judged = skew_safe_left_join(
        checked,
        assess_hosts(checked, rules.max_host_failure_rate),
        "host",
        spread_by="doc_id",
    )
    rejected = F.coalesce("host_rejected", F.lit(False))
    return judged.withColumns(
        {"host_rejected": rejected, "kept": (F.size("failed_rules") == 0) & ~rejected}
    )


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), origin: str = "source"
) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `host`, the signals, `failed_rules`, the host's verdict and `kept`.

    `origin` names the column with the URL or source. Other columns than it, `doc_id` and `text` are ignored.
    """
    return _apply_quality_rules(
        docs.select(
            *(column.alias(name) for name, column in _input_columns(origin).items())
        ),
        rules,
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), origin: str = "source"
) -> DataFrame:
    """The rows that `assess` keeps, with all their columns unchanged whatever their names."""
    return restore_columns(
        _apply_quality_rules(
            stash_columns(docs, **_input_columns(origin)), rules
        ).filter("kept"),
        docs,
    )
