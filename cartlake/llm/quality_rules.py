"""A ledger of quality rule failures per document, and the filtering policies applied to it.

Scanning the text is the expensive step, so it happens once: the ledger stores the text metrics and
a bitmask of failed rules. Policies and rule ablations then run on the ledger alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import record, sanitize_text, expand_struct
from cartlake.llm.text_measures import compute_text_metrics


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the text metrics. Never reassign a bit: stored ledgers depend on it."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass. Bump the version whenever a policy changes."""

    version: int
    rules: tuple[Rule, ...]

    def violations(self) -> Column:
        """Return the bitmask of this policy's rules that a ledger row fails."""
        return F.col("failed_rules").bitwiseAND(sum({rule.mask for rule in self.rules}))


RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule(5, "few_letters", "100 * n_letters < 50 * word_chars"),
    Rule(6, "shouting", "100 * n_capitals > 50 * n_letters"),
    Rule(7, "stuttering", "100 * n_stutters > 20 * n_words"),
    Rule(8, "abusive", "n_insults >= 2 AND 100 * n_insults > n_words"),
    Rule(9, "flagged_words", "n_flagged >= 2 AND 100 * n_flagged > n_words"),
)

BASE_POLICY = Policy(1, RULES[:2])
PROSE_POLICY = Policy(2, RULES[:8])
CIVIL_PROSE_POLICY = Policy(3, RULES[:9])
MODERATED_PROSE_POLICY = Policy(4, RULES[:10])
CURRENT_POLICY = MODERATED_PROSE_POLICY


def evaluate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, flagged_words: Sequence[str] = ()
) -> DataFrame:
    """Add the ``compute_text_metrics`` columns for each full text and a ``failed_rules`` bitmask.

    Null or empty text gets 0 for every metric and fails ``too_short``. A rule passes if its
    predicate is null. Every row is evaluated, including duplicates, and existing columns with the
    same names as the outputs are replaced.

    Args:
        flagged_words: Lowercase words to flag, as returned by ``learn_flagged_words``.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("each rule needs its own bit, from 0 to 62")
    failure_mask = reduce(
        lambda mask, rule: mask.bitwiseOR(
            F.when(F.expr(rule.fails_if), rule.mask).otherwise(0)
        ),
        rules,
        F.lit(0).cast("bigint"),
    )
    metrics_df = expand_struct(
        docs, compute_text_metrics(sanitize_text(), flagged_words)
    )
    return metrics_df.withColumn("failed_rules", failure_mask)


def write_ledger(
    docs: DataFrame,
    folder: str,
    rules: Sequence[Rule] = RULES,
    flagged_words: Sequence[str] = (),
) -> DataFrame:
    """Write ``doc_id``, metrics and failure bitmasks to a new ``folder`` and read them back."""
    ledger = evaluate_rules(docs.select("doc_id", "text"), rules, flagged_words).drop(
        "text"
    )
    ledger.write.parquet(folder)
    return docs.sparkSession.read.schema(ledger.schema).parquet(folder)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept`` (true if all of the policy's rules passed) and ``policy_version``."""
    return ledger.withColumns(
        {"kept": policy.violations() == 0, "policy_version": F.lit(policy.version)}
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Compute the impact of each ``rule`` in a policy in one pass. An empty ledger yields zeros.

    ``n_failed``                      number of documents that fail the rule
    ``n_rescued``, ``words_rescued``  documents and words that removing the rule would retain
    ``sometimes_with``                bitmask of other rules failed by any of its failing documents
    ``always_with``                   bitmask of those failed by all; each makes this rule redundant
    """
    violations = policy.violations()

    def aggregate_rule_stats(rule: Rule) -> Column:
        co_failures = F.when(
            violations.bitwiseAND(rule.mask) != 0, violations.bitwiseXOR(rule.mask)
        )
        return record(
            rule=F.lit(rule.name),
            n_failed=F.count(co_failures),
            n_rescued=F.count_if(co_failures == 0),
            words_rescued=F.coalesce(
                F.sum(F.when(co_failures == 0, F.col("n_words"))), F.lit(0)
            ),
            sometimes_with=F.coalesce(F.bit_or(co_failures), F.lit(0)),
            always_with=F.coalesce(F.bit_and(co_failures), F.lit(0)),
        )

    stats_df = ledger.agg(
        F.array(*map(aggregate_rule_stats, policy.rules)).alias("effects")
    )
    return stats_df.select(F.inline("effects"))
