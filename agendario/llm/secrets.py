"""Incremental secret scanning that applies each rule to the same content only once.

Each version of a text is a blob, keyed by the SHA-256 of its content. A scan cache records which
rule versions have been applied to each blob, along with their findings. It stores only offsets,
never the secrets themselves. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.functions.columns import or_empty
from agendario.llm.spans import find_matches, mask_spans
from agendario.llm.tables import temp_column_name
from agendario.session import materialize, temporary_tables
from agendario.sources import files

# Broadcast up to this many unscanned blob hashes to avoid shuffling texts that are already scanned.
MAX_BROADCAST_BLOBS = 100_000

_SCAN_CACHE_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """Reports the leftmost non-overlapping ``pattern`` matches that contain a ``confirm`` match.

    ``needs`` is a substring present in every match; texts without it are skipped.
    """

    kind: str
    pattern: str
    confirm: str | None = None
    needs: str | None = None

    @property
    def version(self) -> str:
        """Hash of the rule definition. Editing the rule invalidates its cached scans."""
        definition = repr((self.kind, self.pattern, self.confirm, self.needs))
        return hashlib.sha256(definition.encode()).hexdigest()[:12]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[a-z0-9+/_.=-]++""",
        confirm=r"""^[^:=]++[:=] *+["']?+.{8}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}+", needs="AKIA"),
    SecretRule("hex", r"[0-9a-f]{32,}+"),
)

# Credentials in other well-known formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----))++"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
        needs="PRIVATE KEY",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", needs=".eyJ"
    ),
    SecretRule(
        "bearer", r"(?<=Bearer )[\w.~+/-]{20,}+=*+", confirm="[0-9]", needs="Bearer "
    ),
    SecretRule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", needs="://"),
    SecretRule("repository_token", r"\bgh[opsru]_[A-Za-z0-9]{36,}+", needs="_"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}+", needs="xox"),
    SecretRule("payment_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}+", needs="k_live_"),
)


class BlobScanCache:
    """Cache of scan results, stored as an append-only Parquet table in ``folder``.

    Each row records both the rules applied to a blob and their findings, so an interrupted scan
    leaves no partial entries and duplicate entries do not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._rules = rules

    def scan(self, df: DataFrame) -> DataFrame:
        """Add a ``spans`` column of secrets in each full ``text``, ordered by start, then rule.

        Rows may be any versions of any paths; all other columns are preserved. A span has
        ``start``, ``end`` and ``kind``, and spans of different kinds may overlap. Null or empty
        text has no spans. Duplicate texts are scanned once and share the same findings.
        """
        self.update(df)
        return self._with_spans(df, "spans")

    def redact(self, df: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace the secrets in ``text`` with ``mask``, preserving nulls and all rows."""
        self.update(df)
        spans_col = temp_column_name()
        masked = mask_spans("text", spans_col, mask)
        return (
            self._with_spans(df, spans_col).withColumn("text", masked).drop(spans_col)
        )

    def update(self, df: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the cache and return their count."""
        blobs_df = df.select(_content_hash().alias("blob"), "text")
        with temporary_tables(self._spark):
            unscanned_df = materialize(self._unseen(blobs_df))
            n_blobs, n_pairs = unscanned_df.agg(
                F.count("*"), F.sum(F.size("rules"))
            ).first()
            if n_blobs == 0:
                return 0
            if n_blobs <= MAX_BROADCAST_BLOBS:
                to_scan_df = blobs_df.join(
                    F.broadcast(unscanned_df), "blob"
                ).dropDuplicates(["blob"])
            else:
                to_scan_df = blobs_df.dropDuplicates(["blob"]).join(
                    unscanned_df, "blob"
                )
            findings = F.concat(*map(_find_rule_matches, self._rules)).alias("findings")
            to_scan_df.select("blob", "rules", findings).write.mode("append").parquet(
                self._folder
            )
        return n_pairs

    def entries(self) -> DataFrame:
        """Return one row per ``blob`` scan, with the ``rules`` versions used and ``findings``."""
        paths = [self._folder] if files.exists(self._spark, self._folder) else []
        return self._spark.read.schema(_SCAN_CACHE_SCHEMA).parquet(*paths)

    def _unseen(self, blobs_df: DataFrame) -> DataFrame:
        """Return the blobs that need scanning, with the current rule versions not yet applied."""
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        pending_rules = F.array_except(
            F.lit([rule.version for rule in self._rules]), or_empty("seen")
        )
        joined_df = blobs_df.select("blob").distinct().join(scanned_df, "blob", "left")
        return joined_df.select("blob", pending_rules.alias("rules")).filter(
            F.size("rules") > 0
        )

    def _with_spans(self, df: DataFrame, output_col: str) -> DataFrame:
        rule_versions = F.lit([rule.version for rule in self._rules])
        kinds = F.lit([rule.kind for rule in self._rules])
        findings_df = (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn(
                "rule", F.array_position(rule_versions, F.col("rule")).cast("int") - 1
            )
            .filter("rule >= 0")
        )
        spans = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rule", "end"))),
            lambda finding: F.struct(
                kinds[finding.rule].alias("kind"),
                finding.start.alias("start"),
                finding.end.alias("end"),
            ),
        )
        hash_col = temp_column_name()
        spans_col = temp_column_name()
        # Materialize to get accurate size statistics and a separate shuffle, so Spark can broadcast
        # the table if it is small, or otherwise split partitions skewed by heavily duplicated blobs.
        spans_df = materialize(
            findings_df.groupBy(F.col("blob").alias(hash_col)).agg(
                spans.alias(spans_col)
            )
        )
        joined_df = df.withColumn(hash_col, _content_hash()).join(
            spans_df, hash_col, "left"
        )
        return joined_df.withColumn(output_col, or_empty(spans_col)).drop(
            hash_col, spans_col
        )


def _content_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _find_rule_matches(rule: SecretRule) -> Column:
    matches = find_matches("text", rule.pattern, rule.needs)
    if rule.confirm:
        matches = F.filter(matches, lambda match: match.value.rlike(rule.confirm))
    findings = F.transform(
        matches,
        lambda match: F.struct(
            F.lit(rule.version).alias("rule"),
            match.start.alias("start"),
            match.end.alias("end"),
        ),
    )
    return or_empty(F.when(F.array_contains("rules", rule.version), findings))
