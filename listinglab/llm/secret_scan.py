"""Detect and redact credentials by classifying regex matches with a random forest.

The forest is trained with MLlib and compiled into a single SQL expression, so scanning is a plain
projection over the documents, with no shuffle and no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from listinglab.llm.secret_features import CANDIDATE_PATTERN, extract_secret_features
from listinglab.llm.text import unpack_row, pack_row
from listinglab.sources.workspace import checkpoint_with_metrics, new_folder

MASK = "<SECRET>"


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector backed by a random forest compiled to SQL.

    `formula` scores the feature array `x`. Candidates scoring at least `threshold` are secrets.
    """

    formula: str
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        num_trees: int = 24,
        max_depth: int = 9,
        max_findings: int = 1_000_000,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on rows with `candidate`, its `before` and `after` context, `path` and `is_secret`.

        Inputs with more than `max_findings` labelled rows are downsampled to about that many.
        Unlabelled rows are ignored, and both classes must be present.
        """
        training_df, metrics = checkpoint_with_metrics(
            findings.where(isnotnull("is_secret")).select(
                array_to_vector(_finding_features()).alias("features"),
                col("is_secret").cast("double").alias("label"),
            ),
            secrets=F.sum("label"),
        )
        if not 0 < (metrics["secrets"] or 0) < metrics["rows"]:
            raise ValueError("the findings must hold both secrets and false alarms")
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        model = classifier.fit(
            training_df.sample(min(1.0, max_findings / metrics["rows"]), seed)
        )
        return cls(_compile_forest_to_sql(findings.sparkSession, model))

    def score(self, findings: DataFrame) -> DataFrame:
        """Add a `score` between 0 and 1 to rows in the input format of `fit`."""
        features_df = findings.withColumn("score", array(_finding_features()))
        return features_df.withColumn("score", self._scores("score")[0])

    def scan(
        self,
        docs: DataFrame,
        path_col: str = "source",
        carry: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the `carry` columns, detected secrets and redacted `text` for each input row.

        `n_candidates` counts regex matches and `n_secrets` those classified as secrets. `secrets`
        lists each secret's `start` (zero-based character offset), `length` and `score`. `path_col`
        names the column containing the document's path.

        Null texts stay null. Null and empty texts have no candidates, and long texts are not
        truncated. A null path matches no path patterns. Duplicate rows are scanned separately.
        Result columns overwrite `carry` columns of the same name. Empty input produces empty output.
        """
        scanned_df = self._scanned(docs, struct(*carry).alias("row"), path_col)
        return unpack_row(
            scanned_df,
            n_candidates=size("candidates").cast("bigint"),
            n_secrets=size(F.filter("scores", lambda s: s >= self.threshold)).cast(
                "bigint"
            ),
            secrets=self._located(),
            text=self._masked(),
        )

    def redact(self, docs: DataFrame, path_col: str = "source") -> DataFrame:
        """Replace each secret in `text` with `MASK`, preserving all rows and columns."""
        scanned_df = self._scanned(docs, pack_row(), path_col)
        return unpack_row(
            scanned_df.select(col("row").withField("text", self._masked()).alias("row"))
        )

    def _scanned(self, docs: DataFrame, row: Column, path_col: str) -> DataFrame:
        """Split each text into `candidates` and the `gaps` around them, and compute `scores`."""
        candidates = coalesce(
            regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0), array()
        )
        gaps = when(size("candidates") > 0, split("text", CANDIDATE_PATTERN))

        def extract_features(candidate: Column, i: Column) -> Column:
            before = concat_ws("", get("candidates", i - 1), get("gaps", i))
            return extract_secret_features(
                candidate, before, get("gaps", i + 1), col("path")
            )

        return (
            docs.select(
                row,
                col("text").cast("string"),
                col(path_col).cast("string").alias("path"),
            )
            .withColumn("candidates", candidates)
            .withColumn("gaps", gaps)
            .withColumn("figures", transform("candidates", extract_features))
            # Use a generator so the optimizer cannot inline the forest at every use of `scores`.
            .withColumn("scores", explode_outer(array(self._scores("figures"))))
        )

    def _scores(self, features_col: str) -> Column:
        return expr(f"transform({features_col}, x -> {self.formula})")

    def _masked(self) -> Column:
        def append_candidate_or_mask(gap: Column, i: Column) -> Column:
            mask_if_secret = when(get("scores", i) >= self.threshold, MASK)
            return concat_ws("", gap, mask_if_secret.otherwise(get("candidates", i)))

        masked_text = concat_ws("", transform("gaps", append_candidate_or_mask))
        return when(array_max("scores") >= self.threshold, masked_text).otherwise(
            col("text")
        )

    def _located(self) -> Column:
        def length_with_gap(candidate: Column, i: Column) -> Column:
            return F.length(get("gaps", i)) + F.length(candidate)

        def make_finding(end: Column, i: Column) -> Column:
            length = F.length(get("candidates", i))
            score = get("scores", i).alias("score")
            return struct((end - length).alias("start"), length.alias("length"), score)

        end_offsets = _prefix_sums(
            transform("candidates", length_with_gap), size("candidates")
        )
        return F.filter(
            transform(end_offsets, make_finding),
            lambda finding: finding["score"] >= self.threshold,
        )


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute inclusive prefix sums of `count` values with a stride-doubling (Hillis-Steele) scan.

    Appending the sums one at a time would take quadratic time.
    """

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    exponents = sequence(lit(0), log2(greatest(count, lit(1))).cast("int"))
    return aggregate(
        transform(exponents, lambda n: F.pow(2, n).cast("int")), values, add_shifted
    )


def _finding_features() -> Column:
    return extract_secret_features(*map(col, ("candidate", "before", "after", "path")))


def _compile_forest_to_sql(
    spark: SparkSession, model: RandomForestClassificationModel
) -> str:
    """Compile the forest into a SQL expression for the probability that a candidate is a secret.

    The size of the expression depends only on the number and depth of the trees.
    """
    model_path = new_folder(spark)
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}

    def compile_node(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.impurityStats[1] / sum(node.impurityStats)}D"
        condition = f"x[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]}D"
        return f"if({condition}, {compile_node(tree_id, node.leftChild)}, {compile_node(tree_id, node.rightChild)})"

    num_trees = model.getNumTrees
    return f"({' + '.join(compile_node(tree_id, 0) for tree_id in range(num_trees))}) / {num_trees}"
