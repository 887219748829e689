"""The site's category taxonomy: an exact mapping of sub-category ids, with range rules as a fallback."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.operators.skew import join_lookup
from undertone.sources.scratch import materialize

# The site's labels for "uncategorised" and "unknown sub-category".
UNCATEGORISED = "未分类"
UNKNOWN_SUB_CATEGORY = "未知子分区"


@dataclass(frozen=True)
class Taxonomy:
    """``entries`` has (tid, sub_name, main_name); ``rules`` has (rule_id, tid_from, tid_to, main_name).

    A rule covers ``tid_from <= tid < tid_to``. If rules overlap, the lowest ``rule_id`` applies.
    """

    entries: DataFrame
    rules: DataFrame

    def match(self, df: DataFrame) -> DataFrame:
        """Add ``matched_by`` (exact, range or null), ``main_name`` and ``sub_name`` for ``tid``.

        Each distinct tid is resolved once, however many videos share it.
        """
        exact_matches = self.entries.selectExpr(
            "tid", "'exact' AS matched_by", "main_name", "sub_name"
        )
        unmatched_tids = (
            df.select("tid")
            .distinct()
            .join(self.entries, "tid", "left")
            .filter("main_name IS NULL")
        )
        range_matches = self._rule_per_tid(unmatched_tids).selectExpr(
            "tid",
            "'range'",
            "main_name",
            f"concat('{UNKNOWN_SUB_CATEGORY}(tid=', tid, ')')",
        )
        joined = join_lookup(
            df,
            materialize(exact_matches.union(range_matches)),
            ["tid"],
            "left",
            spread_by="bvid",
        )
        return joined.select(*df.columns, "matched_by", "main_name", "sub_name")

    def lookup(self, videos: DataFrame) -> DataFrame:
        """Apply ``match``, falling back to ``tname`` and then to defaults so that names are never null."""
        fallback_name = "nullif(tname, '')"
        return self.match(videos).selectExpr(
            *videos.columns,
            f"coalesce(matched_by, if({fallback_name} IS NULL, 'none', 'tname')) AS matched_by",
            f"coalesce(main_name, {fallback_name}, '{UNCATEGORISED}') AS main_name",
            f"coalesce(sub_name, {fallback_name}, '') AS sub_name",
        )

    def repair(self, videos: DataFrame) -> DataFrame:
        """Backfill ``category`` and ``tname`` from ``tid`` where the category is empty, and add ``status``."""
        videos_with_status = self.match(videos).selectExpr(
            "*",
            """CASE WHEN tid IS NULL THEN 'no_tid'
                    WHEN category != '' THEN 'already_set'
                    WHEN matched_by IS NULL THEN 'unknown_tid' ELSE 'fixed' END AS status""",
        )
        return videos_with_status.withColumns(
            {
                "category": F.expr("if(status = 'fixed', main_name, category)"),
                "tname": F.expr("if(status = 'fixed', sub_name, tname)"),
            }
        ).drop("matched_by", "main_name", "sub_name")

    def _rule_per_tid(self, tids: DataFrame) -> DataFrame:
        """Match tids to range rules with a binned equi-join, probing each tid's bin at every scale.

        A rule's bin size is its range length rounded up to a power of two, so it spans at most
        two bins.
        """
        rule_bins = (
            self.rules.filter("tid_from < tid_to")
            .selectExpr(
                "*",
                "int(least(ceil(log2(tid_to::DECIMAL(20) - tid_from)), 63)) AS scale",
            )
            .selectExpr(
                "*",
                "explode(sequence(shiftright(tid_from, scale), shiftright(tid_to - 1, scale))) AS cell",
            )
        )
        tid_scales = tids.selectExpr("tid", "explode(sequence(0, 63)) AS scale")
        tid_bins = tid_scales.selectExpr("*", "shiftright(tid, scale) AS cell")
        matches = tid_bins.join(rule_bins, ["scale", "cell"]).filter(
            "tid >= tid_from AND tid < tid_to"
        )
        return matches.groupBy("tid").agg(
            F.expr("min_by(main_name, rule_id) AS main_name")
        )
