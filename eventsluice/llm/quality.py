"""Document-level and host-level quality filters, implemented entirely as Spark SQL expressions.

Each host's failure rate is shrunk towards the corpus rate using a beta prior fitted to all hosts, so a small host isn't
blocked for a few bad documents. All documents from a blocked host are dropped, even those that pass the rules.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventsluice.llm.columns import WORD_PATTERN, let, text_key, text_or_empty, words
from eventsluice.session import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 5


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``min_words`` and ``max_repeat_percent`` define the base rules."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    min_mean_word_length: float = 2
    max_mean_word_length: float = 20
    max_host_failure_rate: float = 0.5

    def base_failed(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * n_words
        )

    def failed(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        return (
            self.base_failed(metrics)
            | (metrics["n_symbols"] > self.max_symbols_per_word * n_words)
            | (
                metrics["n_dup_lines"]
                > self.max_duplicate_line_share * metrics["n_lines"]
            )
            | ~metrics["word_chars"].between(
                self.min_mean_word_length * n_words, self.max_mean_word_length * n_words
            )
        )


def compute_text_metrics(text: Column) -> Column:
    """Compute a struct of quality metrics for a text column.

    The fields are ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and ``n_repeat_words``.
    Lines are split on ``\\n`` and counted only if they contain a word; a duplicate line equals an earlier one. Repeated
    words are those covered by a 5-gram that occurs more than once, including its first occurrence.
    """

    def build_metrics(all_words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.array_join(all_words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(all_words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda all_words: let(
            lines_with_words, lambda lines: build_metrics(all_words, lines)
        ),
    )


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, ``text_key``, ``compute_text_metrics`` fields, rule results and ``kept``.

    ``base_failed`` flags too few words (including null and empty texts) or too many repeated words; ``failed`` flags
    any rule failure. ``host_failure_rate`` and ``host_blocked`` come from ``evaluate_hosts``. Rows with a null host
    have a null rate and are evaluated on their text alone. Duplicate rows are evaluated separately, and each counts
    towards its host. Empty input gives an empty result.
    """
    doc_metrics = docs.select(
        "doc_id",
        F.col(host_col).alias("host"),
        text_key().alias("text_key"),
        compute_text_metrics(text_or_empty()).alias("counts"),
    )
    metrics = F.col("counts")
    results = rules.base_failed(metrics).alias("base_failed"), rules.failed(
        metrics
    ).alias("failed")
    evaluated_docs = materialize(doc_metrics, "text-counts").select(
        "doc_id", "host", "text_key", "counts.*", *results
    )
    # Both sides are materialized, so Spark broadcasts only a small host table and otherwise splits skewed partitions.
    hosts = materialize(
        evaluate_hosts(evaluated_docs, rules).select(
            "host", "host_failure_rate", "host_blocked"
        ),
        "hosts",
    )
    results = evaluated_docs.join(hosts, "host", "left").fillna(False, "host_blocked")
    is_kept = ~F.col("failed") & ~F.col("host_blocked")
    return results.select(
        *evaluated_docs.columns,
        "host_failure_rate",
        "host_blocked",
        is_kept.alias("kept")
    )


def evaluate_hosts(
    evaluated_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed`` by ``host`` into ``n_docs``, ``n_failed``, ``host_failure_rate`` and ``host_blocked``.

    The rate is the posterior mean. A host is blocked if its rate exceeds the threshold and is more than two posterior
    standard deviations above the corpus rate. If all hosts have similar rates, the host is not a useful quality signal.
    """
    hosts = evaluated_docs.filter(F.isnotnull("host")).groupBy("host")
    hosts = hosts.agg(
        F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
    )
    prior_mean, prior_strength = _fit_beta_prior(hosts)
    posterior_strength = F.col("n_docs") + prior_strength
    failure_rate = (
        F.col("n_failed") + prior_mean * prior_strength
    ) / posterior_strength
    stddev = F.sqrt(failure_rate * (1 - failure_rate) / (posterior_strength + 1))
    is_blocked = (failure_rate > rules.max_host_failure_rate) & (
        failure_rate - 2 * stddev > prior_mean
    )
    return hosts.withColumns(
        {"host_failure_rate": failure_rate, "host_blocked": is_blocked}
    )


def drop_low_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all their original columns.

    Each row is materialized with its pass/fail result, so only the blocked hosts are joined back. Text is shuffled only
    if there are too many blocked hosts for Spark to broadcast.
    """
    passing_row = F.when(
        ~let(compute_text_metrics(text_or_empty()), rules.failed), F.struct("*")
    )
    evaluated_docs = materialize(
        docs.select(F.col(host_col).alias("host"), passing_row.alias("passed")),
        "judged",
    )
    hosts = evaluate_hosts(
        evaluated_docs.select("host", F.isnull("passed").alias("failed")), rules
    )
    blocked_hosts = materialize(
        hosts.filter("host_blocked").select("host").hint("rebalance"), "blocked"
    )
    return (
        evaluated_docs.filter(F.isnotnull("passed"))
        .join(blocked_hosts, "host", "left_anti")
        .select("passed.*")
    )


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (in documents) by the method of moments for beta-binomial counts."""
    n_docs = F.col("n_docs").cast("double")
    n_failed = F.col("n_failed").cast("double")
    n_hosts, total_docs, total_failed, sum_sq_sizes, weighted_sq_rates = hosts.agg(
        F.count("*"),
        F.sum(n_docs),
        F.sum(n_failed),
        F.sum(n_docs * n_docs),
        F.sum(n_failed * n_failed / n_docs),
    ).first()
    if not n_hosts:
        return 0.0, 1.0
    mean = total_failed / total_docs
    max_overdispersion = (
        mean * (1 - mean) * (total_docs - sum_sq_sizes / total_docs - (n_hosts - 1))
    )
    overdispersion = (
        weighted_sq_rates - total_failed * mean - mean * (1 - mean) * (n_hosts - 1)
    )
    correlation = (
        overdispersion / max_overdispersion if max_overdispersion > 1e-9 else 0
    )
    # Use a strength of at least two documents so that a single failure never blocks a host.
    return mean, max(1 / max(correlation, 1e-9) - 1, 2.0)


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by exact comparison."""

    def get_ngram(start: Column) -> Column:
        return F.slice(all_words, start, _REPEAT_NGRAM_SIZE)

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _duplicate_window_starts(
            F.transform(hashes, lambda value, index: _window_struct(value, index + 1))
        )
        starts = _duplicate_window_starts(
            F.transform(
                candidates,
                lambda start: _window_struct(
                    F.array_join(get_ngram(start), " "), start
                ),
            )
        )
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeats, let(F.sort_array(starts), _count_covered_words)
        ).otherwise(0)

    n_ngrams = F.size(all_words) - (_REPEAT_NGRAM_SIZE - 1)
    ngram_hashes = F.transform(
        F.sequence(F.lit(1), n_ngrams), lambda start: F.xxhash64(get_ngram(start))
    )
    return F.when(n_ngrams > 1, let(ngram_hashes, count_from_hashes)).otherwise(0)


def _window_struct(key: Column, start: Column) -> Column:
    return F.struct(key.alias("key"), start.alias("start"))


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the start positions of windows with duplicate keys, found by sorting and comparing adjacent entries."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                F.get(sorted_windows, index + step)["key"] for step in (-1, 1)
            )
            return (entry["key"] == prev_key) | (entry["key"] == next_key)

        return F.filter(sorted_windows, is_duplicate)["start"]

    return let(F.sort_array(windows), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    gaps = F.transform(starts, lambda start, index: start - F.get(starts, index - 1))
    return F.aggregate(
        gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_REPEAT_NGRAM_SIZE))
    )
