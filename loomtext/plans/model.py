"""Model jobs: fitting, step-wise training, resuming, checkpoints and encoders.

Training rows are the text vectors whose headline carries exactly one
distinct label; they are split per label exactly as the training set is
(test fraction 0.2, seed 1).
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ..functions.text import is_blank
from ..operators import labels as lab
from ..operators import model as md
from ..operators import sampling
from ..operators import text as tx
from ..operators.scoring import Head, load_head
from ..session import materialize, new_work_path, read_table, small_table, spread_for_python
from ..sources.checkpoint import ModelState, load_model, save_model
from . import text as text_jobs

log = logging.getLogger(__name__)

TEST_SIZE = 0.2
SEED = 1
RUN_ID = "run-0"

HISTORY_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("step", LongType(), False),
        StructField("epoch", IntegerType(), False),
        StructField("batch_id", LongType(), False),
        StructField("loss", DoubleType(), True),
        StructField("accuracy", DoubleType(), True),
    ]
)


def labelled_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """gid, label, vector (array<double>) and split for every trainable vector row.

    The split reads its rows several times, so the join with the corpus is written once.
    """
    vectors = read_table(spark, tables_dir, "text_vectors").select("gid", "vector")
    corpus = read_table(spark, tables_dir, "headlines").select("gid", "label")
    rows = md.labelled_vectors(vectors, corpus)
    rows = materialize(rows.withColumn("vector", F.col("vector").cast("array<double>")), "labelled_vectors")
    return sampling.stratified_split(rows, test_size=TEST_SIZE, seed=SEED)


def encoder_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label of the trainable vectors: rows, mean norm, centroid norm, mean cosine to the centroid."""
    vectors = read_table(spark, tables_dir, "text_vectors").select("gid", "vector")
    corpus = read_table(spark, tables_dir, "headlines").select("gid", "label")
    return md.vector_report(md.labelled_vectors(vectors, corpus))


ENCODER_VECTORS_REPORT_SQL = """
WITH lab AS (SELECT gid, min(label) AS label FROM headlines WHERE label IS NOT NULL
             GROUP BY gid HAVING count(DISTINCT label) = 1),
r AS (SELECT lab.label, CAST(v.vector AS DOUBLE[]) AS x FROM text_vectors v JOIN lab ON lab.gid = v.gid
      WHERE v.vector IS NOT NULL),
e AS (SELECT label, unnest(range(1, len(x) + 1)) AS j, unnest(x) AS xj FROM r),
c AS (SELECT label, list(cx ORDER BY j) AS cent FROM (SELECT label, j, avg(xj) AS cx FROM e GROUP BY label, j)
      GROUP BY label)
SELECT r.label, count(*) AS n_rows,
       avg(sqrt(list_sum(list_transform(r.x, lambda v: v * v)))) AS mean_norm,
       any_value(sqrt(list_sum(list_transform(c.cent, lambda v: v * v)))) AS centroid_norm,
       avg(list_inner_product(r.x, c.cent)
           / (sqrt(list_sum(list_transform(r.x, lambda v: v * v))) * sqrt(list_sum(list_transform(c.cent, lambda v: v * v)))))
         AS mean_cosine
FROM r JOIN c ON c.label = r.label GROUP BY r.label
"""


# ---- one optimiser step from the stored head ----------------------------


def train_step(spark: SparkSession, tables_dir: str, lr: float = 2e-5) -> DataFrame:
    """Mean-loss gradient over all trainable rows and the first AdamW update of the stored head."""
    head_df = read_table(spark, tables_dir, "head_weights")
    head = load_head(head_df)
    vectors = read_table(spark, tables_dir, "text_vectors").select("gid", "vector")
    corpus = read_table(spark, tables_dir, "headlines").select("gid", "label")
    rows = md.labelled_vectors(vectors, corpus)
    rows = rows.withColumn("label_id", head.id_of(F.col("label"))).where(F.col("label_id").isNotNull())
    rows = rows.select(F.col("vector").cast("array<double>").alias("features"), "label_id")
    state = ModelState(labels=head.labels, weight=np.array(head.weights), bias=np.array(head.biases))
    loss = md.mean_gradient_step(rows, state, md.AdamW(lr=lr))
    out = [
        (k, head.labels[k], state.weight[k].tolist(), float(state.bias[k]), float(loss))
        for k in range(head.n_classes)
    ]
    return spark.createDataFrame(out, "label_id int, label string, weight array<double>, bias double, loss double")


TRAIN_STEP_SQL = """
WITH lab AS (SELECT gid, min(label) AS label FROM headlines WHERE label IS NOT NULL
             GROUP BY gid HAVING count(DISTINCT label) = 1),
hw AS (SELECT list(struct_pack(w := weight, b := bias) ORDER BY label_id) AS head FROM head_weights),
r AS (SELECT v.vector, h.label_id AS y
      FROM text_vectors v JOIN lab ON lab.gid = v.gid JOIN head_weights h ON h.label = lab.label
      WHERE v.vector IS NOT NULL),
z AS (SELECT vector, y, list_transform((SELECT head FROM hw),
        lambda h: list_reduce(list_transform(range(1, len(vector) + 1),
                                lambda j: CAST(vector[j] AS DOUBLE) * CAST(h.w[j] AS DOUBLE)),
                  lambda a, c: a + c) + h.b) AS z
      FROM r),
p AS (SELECT vector, y, z, list_max(z) AS m,
             list_sum(list_transform(z, lambda x: exp(x - list_max(z)))) AS s FROM z),
d AS (SELECT vector, m + ln(s) - z[y + 1] AS loss,
             list_transform(range(0, len(z)),
                            lambda k: exp(z[k + 1] - m) / s - CASE WHEN k = y THEN 1 ELSE 0 END) AS dz
      FROM p),
e AS (SELECT unnest(range(0, len(dz))) AS k, unnest(dz) AS dk, vector FROM d),
f AS (SELECT k, dk, unnest(range(1, len(vector) + 1)) AS j, unnest(vector) AS x FROM e),
n AS (SELECT count(*) AS n FROM d),
gw AS (SELECT k, j, sum(dk * CAST(x AS DOUBLE)) / (SELECT n FROM n) AS g FROM f GROUP BY k, j),
gb AS (SELECT k, sum(dk) / (SELECT n FROM n) AS g FROM e GROUP BY k),
nw AS (SELECT gw.k, list(CAST(h.weight[gw.j] AS DOUBLE)
             - 2e-5 * (sqrt(0.001) / 0.1) * (0.1 * gw.g) / (sqrt(0.001 * gw.g * gw.g) + 1e-8) ORDER BY gw.j) AS weight
       FROM gw JOIN head_weights h ON h.label_id = gw.k GROUP BY gw.k)
SELECT h.label_id, h.label, nw.weight,
       h.bias - 2e-5 * (sqrt(0.001) / 0.1) * (0.1 * gb.g) / (sqrt(0.001 * gb.g * gb.g) + 1e-8) AS bias,
       (SELECT avg(loss) FROM d) AS loss
FROM head_weights h JOIN nw ON nw.k = h.label_id JOIN gb ON gb.k = h.label_id
"""


# ---- MLlib fit on text vectors ------------------------------------------


def _index_of(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    index = lab.label_index(rows.select("label"))
    labels = [r["label"] for r in index.orderBy("label_id").collect()]
    return index, labels


def fit_classifier(
    spark: SparkSession, tables_dir: str, weighted: bool = False, max_iter: int = 30
) -> DataFrame:
    """Multinomial logistic regression on the train split; predictions for the test split.

    The labelled split is written once as a table, so the label index, the
    iterative fit and the test predictions all read it instead of recomputing
    the split.  MLlib's L-BFGS aggregates gradients across tasks (tree
    aggregation), so the fit scales with the cluster.  The fitted weights are
    stored as a checkpoint with their label index.
    """
    work = new_work_path(spark, "fit_classifier")
    labelled_split(spark, tables_dir).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    train = rows.where(F.col("split") == "train")
    index, labels = _index_of(train)
    train = lab.encode_labels(train, index)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label_id", family="multinomial", maxIter=max_iter, regParam=1e-4, tol=1e-6
    )
    if weighted:
        weights = lab.class_weights(train.select("label")).select("label", "weight")
        train = train.join(small_table(weights, "label_weights"), "label")
        lr = lr.setWeightCol("weight")
    fitted = lr.fit(
        train.withColumn("features", array_to_vector("vector")).withColumn("label_id", F.col("label_id").cast("double"))
    )
    state = ModelState(
        labels=labels,
        weight=fitted.coefficientMatrix.toArray(),
        bias=fitted.interceptVector.toArray(),
        settings={"estimator": "multinomial logistic regression", "class_weights": weighted},
    )
    save_model(spark, state, f"{work}/model", 0.0, 0)
    head = Head(labels)
    test = rows.where(F.col("split") == "test").withColumn("features", array_to_vector("vector"))
    scored = fitted.transform(test).withColumn("_p", vector_to_array("probability"))
    return scored.select(
        "gid",
        "label",
        head.label_of(F.col("prediction").cast("int")).alias("predicted"),
        F.array_max("_p").alias("prob"),
    )


# ---- step-wise training with checkpoints ----------------------------------


class TrainingRun:
    """Everything a step-wise run needs: features tables, classes and settings.

    The labelled split is written once, and so are the training rows with
    their batches and the test rows.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, settings: md.TrainSettings | None = None, work: str | None = None):
        self.spark = spark
        self.settings = settings or md.TrainSettings()
        self.work = work or new_work_path(spark, "train_classifier")
        labelled_split(spark, tables_dir).write.parquet(f"{self.work}/rows")
        rows = spark.read.parquet(f"{self.work}/rows")
        train = rows.where(F.col("split") == "train")
        # Classes are indexed over all trainable rows, as the label index is.
        index, self.labels = _index_of(rows)
        encoded = lab.encode_labels(rows, index).select(
            "gid", "label", "split", F.col("vector").alias("features"), "label_id"
        )
        n_train = train.count()
        self.batch_size = max(1, n_train // self.settings.steps_per_epoch)
        self.n_batches = n_train // self.batch_size
        shuffled = sampling.seeded_shuffle(
            encoded.where(F.col("split") == "train"), ["split"], seed=self.settings.seed,
            key_cols=["gid", "label"], pos_col="_pos", total_col="_m",
        )
        batched = sampling.batch_columns(shuffled, "_pos", "_m", self.batch_size).where(F.col("batch_id").isNotNull())
        batched.select("batch_id", "features", "label_id").write.parquet(f"{self.work}/train_batches")
        encoded.where(F.col("split") == "test").select("features", "label_id").write.parquet(f"{self.work}/test_rows")
        self.batches = spark.read.parquet(f"{self.work}/train_batches")
        self.test = spark.read.parquet(f"{self.work}/test_rows")
        first = self.batches.select(F.size("features").alias("d")).limit(1).collect()
        self.n_features = first[0]["d"] if first else 0
        self.saved: list[tuple[int, str]] = []

    def _save(self, state: ModelState, accuracy: float, step: int) -> None:
        path = save_model(self.spark, state, f"{self.work}/checkpoints/model", accuracy, step)
        self.saved.append((step, path))

    def run(self, state: ModelState | None = None, run_id: str = RUN_ID, stop_after_step: int | None = None) -> list[tuple]:
        """Train from ``state`` (or from zero weights); history is appended to the history table as it goes."""
        state = state or md.initial_state(self.labels, self.n_features)
        state.settings = {"lr": self.settings.optimizer.lr, "batch_size": self.batch_size, "epochs": self.settings.epochs}
        history = md.train_steps(
            self.batches, self.n_batches, self.test, state, self.settings, run_id, self._save, stop_after_step,
            self.append_history,
        )
        if stop_after_step is None:
            state.accuracy = md.evaluate(self.test, state)
            save_model(self.spark, state, f"{self.work}/final/model", state.accuracy or 0.0, state.step)
        self.state = state
        return history

    @property
    def history_path(self) -> str:
        return f"{self.work}/history"

    def append_history(self, rows: list[tuple]) -> None:
        """Append history rows, stamped with the time they were logged."""
        frame = self.spark.createDataFrame(rows, HISTORY_SCHEMA).withColumn("logged_at", F.current_timestamp())
        frame.coalesce(1).write.mode("append").parquet(self.history_path)

    def history(self) -> DataFrame:
        """The history table: every logged row, replays after a restart included."""
        return self.spark.read.parquet(self.history_path)


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the head in steps; returns (and writes) the per-step history."""
    run = TrainingRun(spark, tables_dir)
    run.run()
    return run.history().select(*HISTORY_SCHEMA.fieldNames())


def resume_training(spark: SparkSession, tables_dir: str, stop_after: int = 107) -> DataFrame:
    """Stop a run after its checkpoint at step 100, resume from that checkpoint, finish.

    The resumed run restores weights, AdamW moments, best accuracy and batch
    position.  Its history from the step after the checkpoint is appended to
    the same history table (where the replayed steps carry a later
    ``logged_at``) and returned.
    """
    run = TrainingRun(spark, tables_dir)
    run.run(stop_after_step=stop_after)
    if not run.saved:
        raise ValueError("the interrupted run saved no checkpoint to resume from")
    step, path = run.saved[-1]
    state = load_model(spark, path, n_features=run.n_features, labels=run.labels)
    log.info("resuming from %s: step %d, accuracy %s", path, state.step, state.accuracy)
    resumed = run.run(state=state)
    return spark.createDataFrame(resumed, HISTORY_SCHEMA)


# ---- checkpoint round trip ------------------------------------------------


def checkpoint_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the stored head with the vocabulary as a checkpoint, save it again, load it back."""
    head = load_head(read_table(spark, tables_dir, "head_weights"))
    vocab = read_table(spark, tables_dir, "vocab")
    state = ModelState(
        labels=head.labels,
        weight=np.array(head.weights),
        bias=np.array(head.biases),
        step=400,
        settings={"max_length": 45},
    )
    base = new_work_path(spark, "checkpoint") + "/model"
    path = save_model(spark, state, base, 85.5, 400, vocab)
    save_model(spark, ModelState(labels=head.labels, weight=np.zeros_like(state.weight), bias=np.zeros_like(state.bias)), base, 85.5, 400, vocab)
    loaded = load_model(spark, path, n_features=state.shape[1], labels=head.labels)
    if loaded.vocab != [r["token"] for r in vocab.orderBy("token_id").collect()]:
        raise ValueError(f"the vocabulary of {path} differs from the one that was saved")
    suffix = path[len(base):]
    rows = [
        (k, loaded.labels[k], [float(x) for x in loaded.weight[k]], float(loaded.bias[k]), int(loaded.step), suffix)
        for k in range(len(loaded.labels))
    ]
    schema = "label_id int, label string, weight array<double>, bias double, step bigint, name_suffix string"
    out = spark.createDataFrame(rows, schema)
    return out.withColumn("weight", F.col("weight").cast("array<float>"))


CHECKPOINT_ROUND_TRIP_SQL = """
SELECT label_id, label, weight, bias, CAST(400 AS BIGINT) AS step, '_Accuracy_85_5_step_400' AS name_suffix
FROM head_weights
"""


# ---- text classifier without an encoder -------------------------------------


def fit_text_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes over hashed tokenizer tokens; predictions for the test split."""
    text_model = TextModel(spark, tables_dir)
    test = text_model.split.where(F.col("split") == "test")
    scored = text_model.model.transform(text_model.hashing.transform(test))
    return scored.select("gid", "label", text_model.head.label_of(F.col("prediction").cast("int")).alias("predicted"))


# ---- text model without an encoder -----------------------------------


class TextModel:
    """Hashed-token naive Bayes fitted on the train split of the corpus."""

    def __init__(self, spark: SparkSession, tables_dir: str, num_features: int = 1 << 16):
        self.tables = text_jobs.tokenizer_tables(spark, tables_dir)
        corpus = read_table(spark, tables_dir, "headlines").select("gid", "label", "text")
        # Spread the scan, not the split: the split is a union whose large
        # branch keeps the scan's partitioning.
        rows = spread_for_python(corpus.where(F.col("label").isNotNull() & ~is_blank(F.col("text"))))
        split = sampling.stratified_split(rows, test_size=TEST_SIZE, seed=SEED)
        # Tokenize once: the index, the fit and the test predictions read the table.
        path = new_work_path(spark, "text_model") + "/tokens"
        split.select("gid", "label", "split", tx.tokens_column(split, F.col("text"), self.tables).alias("tokens")).write.parquet(path)
        self.split = spark.read.parquet(path)
        train = self.split.where(F.col("split") == "train")
        index, self.labels = _index_of(train)
        self.hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
        train = self.hashing.transform(
            lab.encode_labels(train, index).withColumn("label_id", F.col("label_id").cast("double"))
        )
        self.model = NaiveBayes(
            featuresCol="features", labelCol="label_id", smoothing=0.1, modelType="multinomial"
        ).fit(train)
        self.head = Head(self.labels)

    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add probs, label_probs, predicted and prob; works on streams too."""
        tokens = df.withColumn("tokens", tx.tokens_column(df, F.col(text_col), self.tables))
        scored = self.model.transform(self.hashing.transform(tokens))
        scored = scored.withColumn("probs", vector_to_array("probability"))
        return scored.select(
            *df.columns,
            "probs",
            F.map_from_arrays(self.head.label_array(), F.col("probs")).alias("label_probs"),
            self.head.label_of(F.col("prediction").cast("int")).alias("predicted"),
            F.array_max("probs").alias("prob"),
        )
