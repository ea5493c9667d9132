"""Training-data preparation for instruction tuning on labelled feedback texts.

Each text becomes ``{field} : {text} Label : `` with the label's readable name as target.
Encoding left-pads to a fixed length and keeps the first ``n`` ids, so an over-long input
loses its target (``n_target_tokens`` shows it). Batching gives every training row one
(batch, position) per epoch from a seeded hash order. Ranks come from a range-partitioned
sort plus per-partition offsets, so no step puts a whole epoch into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fimforge.functions import tokens as T
from fimforge.functions.draws import DEFAULT_SEED
from fimforge.functions.text import strip_ws

TEXT_FIELD = "text"
BATCH_SIZE = 8
EPOCHS = 3


def load_labelled_splits(texts: DataFrame, names: DataFrame) -> DataFrame:
    named = names.select(F.col("class_id").alias("label"), F.replace(F.col("name"), F.lit("_"), F.lit(" "))
                         .alias("label_text"))
    return texts.join(named, "label", "left").select("text_id", "split", "text", "label", "label_text")


def instruction_texts(labelled: DataFrame, field: str = TEXT_FIELD) -> DataFrame:
    text_in = F.concat(F.lit(f"{field} : "), F.coalesce(F.col("text"), F.lit("")), F.lit(" Label : "))
    return labelled.select("text_id", "split", text_in.alias("input"), F.col("label_text").alias("target"))


def _encode_train(input_ids: Column, target_ids: Column, n: int) -> dict[str, Column]:
    ids = F.concat(T.int_array(T.BOS_ID), input_ids, target_ids, T.int_array(T.EOS_ID))
    labels = F.concat(F.array_repeat(F.lit(T.IGNORE_INDEX), F.size(input_ids) + F.lit(1)).cast("array<int>"),
                      target_ids, T.int_array(T.EOS_ID))
    mask = F.array_repeat(F.lit(1), F.size(ids)).cast("array<int>")
    labels_n = T.left_pad(labels, T.IGNORE_INDEX, n)
    return {
        "input_ids": T.left_pad(ids, T.PAD_ID, n),
        "attention_mask": T.left_pad(mask, 0, n),
        "labels": labels_n,
        "n_target_tokens": F.size(F.filter(labels_n, lambda x: x != F.lit(T.IGNORE_INDEX))).cast("int"),
    }


def encode_training_examples(instructions: DataFrame, n: int = T.MAX_LENGTH) -> DataFrame:
    rows = instructions.filter((F.col("split") == "train") & F.col("target").isNotNull())
    enc = _encode_train(T.standin_ids(F.col("input")), T.standin_ids(F.col("target")), n)
    return rows.select("text_id", *[c.alias(k) for k, c in enc.items()])


def encode_inference_inputs(instructions: DataFrame, n: int = T.MAX_LENGTH) -> DataFrame:
    rows = instructions.filter(F.col("split") == "test")
    ids = F.concat(T.int_array(T.BOS_ID), T.standin_ids(F.col("input")))
    mask = F.array_repeat(F.lit(1), F.size(ids)).cast("array<int>")
    return rows.select("text_id", T.left_pad(ids, T.PAD_ID, n).alias("input_ids"),
                       T.left_pad(mask, 0, n).alias("attention_mask"))


def longest_label_tokens(names: DataFrame) -> DataFrame:
    n_ids = F.lit(1) + F.length(F.replace(F.col("name"), F.lit("_"), F.lit(" ")))
    return names.agg(F.max(n_ids).cast("int").alias("target_max_length"),
                     F.count(F.lit(1)).alias("n_classes"))


def ordered_rank(df: DataFrame, group_cols: list[str], order_cols: list[str],
                 n_partitions: int | None = None) -> DataFrame:
    """0-based ``rank`` of each row within its group by ``order_cols`` (a total order).

    A range-partitioned sort spreads even one huge group over many tasks; per-(partition,
    group) counts, a table of at most partitions x groups rows, give each partition's offset.
    The sorted rows are checkpointed to the shared checkpoint folder first so the counts and
    the ranks see the same partition assignment even after an executor is lost.
    """
    spark = df.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    sorted_df = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    from fimforge.session import checkpoint_root
    checkpoint_root(spark)
    sorted_df = sorted_df.checkpoint(eager=True)
    stats = sorted_df.groupBy("_pid", *group_cols).agg(F.min("_mid").alias("_first"),
                                                       F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_pid")
    stats = stats.withColumn("_before", F.sum("_n").over(w) - F.col("_n"))
    ranked = sorted_df.join(F.broadcast(stats.drop("_n")), ["_pid", *group_cols])
    return ranked.withColumn("rank", (F.col("_before") + F.col("_mid") - F.col("_first")).cast("bigint")) \
        .drop("_pid", "_mid", "_first", "_before")


def shuffle_into_batches(train_ids: DataFrame, test_ids: DataFrame, shards: int = 1,
                         epochs: int = EPOCHS, seed: int = DEFAULT_SEED,
                         batch_size: int = BATCH_SIZE) -> DataFrame:
    """(split, epoch, shard, batch_index, position, text_id) for train rows in every epoch
    (seeded hash order, new per epoch) and test rows in epoch 0 by text_id."""
    epoch_list = F.array(*[F.lit(e) for e in range(epochs)])
    order_key = F.xxhash64(F.lit(seed), F.col("epoch"), F.col("text_id"))
    train = (train_ids.select("text_id").withColumn("epoch", F.explode(epoch_list))
             .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), F.col("text_id")), F.lit(shards)).cast("int"))
             .withColumn("_order", order_key)
             .withColumn("split", F.lit("train")))
    test = (test_ids.select("text_id").withColumn("epoch", F.lit(0)).withColumn("shard", F.lit(0))
            .withColumn("_order", F.col("text_id")).withColumn("split", F.lit("test")))
    both = train.unionByName(test)
    ranked = ordered_rank(both, ["split", "epoch", "shard"], ["_order", "text_id"])
    return ranked.select(
        "split", F.col("epoch").cast("int").alias("epoch"), F.col("shard").cast("int").alias("shard"),
        F.floor(F.col("rank") / batch_size).cast("int").alias("batch_index"),
        F.pmod(F.col("rank"), F.lit(batch_size)).cast("int").alias("position"), "text_id")


def prepare_training_batches(batches: DataFrame, train_enc: DataFrame, test_enc: DataFrame) -> DataFrame:
    """One row per batch with its rows' arrays in position order (at most 8 rows each)."""
    enc = train_enc.select("text_id", "input_ids", "attention_mask", "labels", F.lit("train").alias("split")) \
        .unionByName(test_enc.select("text_id", "input_ids", "attention_mask",
                                     F.lit(None).cast("array<int>").alias("labels"), F.lit("test").alias("split")))
    rows = batches.join(enc, ["split", "text_id"])
    item = F.struct("position", "text_id", "input_ids", "attention_mask", "labels")
    grouped = rows.groupBy("split", "epoch", "shard", "batch_index").agg(
        F.array_sort(F.collect_list(item)).alias("items"))
    is_test = F.col("split") == "test"
    return grouped.select(
        "split", "epoch", "shard", "batch_index",
        F.transform("items", lambda x: x["text_id"]).alias("text_ids"),
        F.transform("items", lambda x: x["input_ids"]).alias("input_ids"),
        F.transform("items", lambda x: x["attention_mask"]).alias("attention_mask"),
        F.when(~is_test, F.transform("items", lambda x: x["labels"])).alias("labels"))


def loss_perplexity_per_epoch(steps: DataFrame) -> DataFrame:
    """Mean batch loss and e**mean per (job, epoch, split), re-logged steps counted once
    (the latest logged try wins)."""
    latest = steps.groupBy("job_id", "epoch", "split", "step").agg(
        F.max_by(F.col("loss"), F.col("logged_at")).alias("loss"))
    return per_epoch_loss(latest)


def per_epoch_loss(latest_steps: DataFrame) -> DataFrame:
    agg = latest_steps.groupBy("job_id", "epoch", "split").agg(
        F.count("loss").alias("n_steps"), F.avg("loss").alias("mean_loss"))
    return agg.withColumn("perplexity", F.exp("mean_loss"))


def decode_argmax_predictions(scores: DataFrame) -> DataFrame:
    """Best id per position of ``logits`` (array of score arrays), decoded with the
    stand-in vocabulary, special ids skipped."""
    ids = T.argmax_ids(F.col("logits"))
    return scores.select("text_id", ids.alias("predicted_ids"), T.decode_standin(ids).alias("predicted_text"))


# ---------------------------------------------------------------- real vocabulary

def _sentencepiece_encoder(model_path: str):
    """An iterator pandas UDF (input, target) -> struct(input_ids, target_ids); the model is
    loaded once per task."""

    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        import sentencepiece as spm
        sp = spm.SentencePieceProcessor(model_file=model_path)
        bos = sp.bos_id()
        for inp, tgt in batches:
            ins = [([bos] if bos >= 0 else []) + sp.encode(s or "") for s in inp]
            tgs = [None if t is None else sp.encode(t) for t in tgt]
            yield pd.DataFrame({"input_ids": ins, "target_ids": tgs})

    return pandas_udf(encode, "struct<input_ids:array<int>,target_ids:array<int>>")


def vocabulary_special_ids(model_path: str) -> dict[str, int]:
    import sentencepiece as spm
    sp = spm.SentencePieceProcessor(model_file=model_path)
    pad = sp.pad_id()
    return {"bos": sp.bos_id(), "eos": sp.eos_id(), "pad": pad if pad >= 0 else sp.eos_id()}


def tokenize_with_vocabulary(instructions: DataFrame, model_path: str, n: int = T.MAX_LENGTH) -> DataFrame:
    """Encode with a SentencePiece model: inputs with BOS, targets without special tokens.

    The model is loaded once per task inside an iterator pandas UDF. Training rows get the
    same padding and loss mask as the stand-in encoding; the pad id falls back to EOS.
    """
    special = vocabulary_special_ids(model_path)
    enc = _sentencepiece_encoder(model_path)(F.col("input"), F.col("target"))
    rows = instructions.select("text_id", "split", enc.alias("e"))
    ids_in, ids_tgt = F.col("e.input_ids"), F.coalesce(F.col("e.target_ids"), F.array().cast("array<int>"))
    has_target = F.col("e.target_ids").isNotNull()
    full = F.when(has_target, F.concat(ids_in, ids_tgt, T.int_array(special["eos"]))).otherwise(ids_in)
    labels = F.when(has_target, F.concat(
        F.array_repeat(F.lit(T.IGNORE_INDEX), F.size(ids_in)).cast("array<int>"), ids_tgt,
        T.int_array(special["eos"])))
    mask = F.array_repeat(F.lit(1), F.size(full)).cast("array<int>")
    return rows.select(
        "text_id", "split", ids_in.alias("input_token_ids"), F.col("e.target_ids").alias("target_token_ids"),
        T.left_pad(full, special["pad"], n).alias("input_ids"),
        T.left_pad(mask, 0, n).alias("attention_mask"),
        F.when(has_target, T.left_pad(labels, T.IGNORE_INDEX, n)).alias("labels"))


# ---------------------------------------------------------------- classifier

def classify_texts(labelled: DataFrame, names: DataFrame, holdout_modulus: int = 5,
                   n_features: int = 1 << 16) -> DataFrame:
    """Fit a classifier on train rows (text_id mod ``holdout_modulus`` != 0) and label the
    test split and the held-out train rows.

    Features are hashed, binary lower-cased word occurrences, so the model's size does not
    grow with the data's vocabulary; an L1-regularised multinomial logistic regression keeps
    the few words that carry the label and ignores the rest. Fitting is deterministic for
    fixed inputs.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, RegexTokenizer

    base = labelled.withColumn("clean_text", F.lower(F.coalesce(F.col("text"), F.lit(""))))
    held = F.pmod(F.col("text_id"), F.lit(holdout_modulus)) == 0
    train = base.filter((F.col("split") == "train") & F.col("label").isNotNull() & ~held)
    scored = base.filter((F.col("split") == "test") | ((F.col("split") == "train") & held))
    words = RegexTokenizer(inputCol="clean_text", outputCol="words", pattern=r"[^\p{L}\p{N}_']+",
                           toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=n_features, binary=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label_d", family="multinomial",
                            maxIter=50, regParam=0.02, elasticNetParam=1.0, tol=1e-5)
    model = Pipeline(stages=[words, tf, lr]).fit(train.withColumn("label_d", F.col("label").cast("double")))
    pred = model.transform(scored)
    named = names.select(F.col("class_id").alias("predicted_label"),
                         F.replace(F.col("name"), F.lit("_"), F.lit(" ")).alias("predicted_name"))
    out = pred.select("text_id", F.when(F.col("split") == "test", F.lit("test")).otherwise(F.lit("holdout"))
                      .alias("split"), F.col("prediction").cast("int").alias("predicted_label"))
    return out.join(named, "predicted_label", "left").select("text_id", "split", "predicted_label",
                                                             "predicted_name")


def decoded_outputs(outputs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``outputs(scores)`` with ``decoded``, the text of the best-scored token at every position.

    A place in a list of scores is a token's index. Null and NaN scores and places without a token never win, ties go to
    the lowest index, and a position without a winner gives no token. Special tokens leave no text. The vocabulary is one
    row of tokens in index order, which Spark sends to all tasks; its size is that of the model's last layer.
    """
    tokens = vocabulary.select("token_index", F.struct("token", "special").alias("entry"))
    places = tokens.agg(F.max("token_index").alias("last")).select(F.explode(F.sequence(F.lit(0).cast("long"), "last"))
                                                                   .alias("token_index"))
    table = places.join(tokens, "token_index", "left").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("token_index", "entry"))), lambda t: t["entry"]).alias("vocabulary"))

    def winner(scores: Column) -> Column:
        ranked = F.transform(scores, lambda score, at: F.when(
            score.isNotNull() & ~F.isnan(score) & F.get("vocabulary", at).isNotNull(), F.struct(score.alias("s"), (-at).alias("k"))))
        return F.get("vocabulary", -F.array_max(ranked)["k"])

    words = F.filter(F.transform("scores", winner), lambda t: t.isNotNull() & ~t["special"])
    return outputs.join(F.broadcast(table)).withColumn(
        "decoded", F.array_join(F.transform(words, lambda t: t["token"]), "")).drop("vocabulary")


def label_accuracy(decoded: DataFrame, texts: DataFrame, names: DataFrame) -> DataFrame:
    """Per job, epoch and true label, how many outputs name the label; outputs of unlabelled texts are left out."""
    truth = texts.select("text_id", "label").join(
        names.select(F.col("class_id").alias("label"), F.translate("name", "_", " ").alias("label_name")), "label")
    return decoded.join(truth, "text_id").groupBy("job_id", "epoch", "label", "label_name").agg(
        F.count(F.lit(1)).alias("n_outputs"), F.count_if(strip_ws(F.col("decoded")) == F.col("label_name")).alias("n_correct")
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_outputs"))
