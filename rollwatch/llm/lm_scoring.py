"""Score documents with a log-bilinear language model trained on the corpus.

A text is tokenized into its words, with A-Z lowercased, followed by one end token.

1. Hash-partition the texts into shards of bounded size, identified by ``lot`` (see ``lots``).
2. Count all training tokens exactly. Each word that reaches a small minimum count gets its own
   embeddings. Rarer words map to hash buckets, whose number grows with the number of rare words.
   Words in a bucket share its embeddings and split its probability by their counts.
3. Store the model as a table (see ``stripes``). A shard receives only the rows its words need, and
   only the fields its task reads, so no process holds the whole vocabulary.
4. Train a local copy of those rows on each shard and average the copies row by row. Repeat over
   several rounds, each on different shards, until all have been used. Then score every shard.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from rollwatch.llm.batches import Batches, map_batches
from rollwatch.llm.documents import select_id_and_text
from rollwatch.llm.log_bilinear import END_TOKEN, ParameterLayout, Scorer, Trainer
from rollwatch.llm.lots import (
    Message,
    shard_texts,
    build_message,
    group_messages,
    unpack_field,
    training_codes,
)
from rollwatch.llm.numbering import materialize_with_index, partition_and_offset
from rollwatch.llm.session import moved_to, create_isolated_session
from rollwatch.llm.stripes import (
    PARAMETER_BLOCKS_SCHEMA,
    REQUESTS_SCHEMA,
    ActiveShards,
    Striping,
)
from rollwatch.session import get_shuffle_partitions
from rollwatch.sources.workspace import MaterializedTable, materialize

_WORDS_PER_TASK = 2**19
_LEXICONS_SCHEMA = "lot long, tokens binary, counts binary, uses binary"
_SCORED_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters.

    Each word seen at least ``min_count`` times gets embeddings of size ``dimensions``; rarer words
    share hash buckets, ``words_per_hash`` per bucket on average. A token is predicted from the
    previous ``context`` tokens. One replica is trained per ``lot_bytes`` of text, and replicas are
    averaged up to ``averagings`` times in each of the ``epochs``. Scoring a shard loads the whole
    class of each of its tokens, so a vocabulary of many millions needs smaller shards or more memory.
    """

    min_count: int = 5
    words_per_hash: int = 16
    dimensions: int = 16
    context: int = 2
    averagings: int = 3
    epochs: int = 1
    lot_bytes: int = 96 * 2**20


class WordCounts(NamedTuple):
    """The training vocabulary: each ``word`` with its ``count`` and dedicated ``token``, if any.

    The end token is the empty word. Other words without a dedicated token hash into ``hashed``.
    """

    words: DataFrame
    total: int
    distinct: int
    hashed: range

    def token(self) -> Column:
        """Return the token ID for ``word``, falling back to a hash bucket if ``token`` is null."""
        hashed_token = self.hashed.start + pmod(xxhash64("word"), len(self.hashed))
        return coalesce(
            when(col("word") == "", END_TOKEN), "token", hashed_token
        ).alias("token")


class TrainedModel(NamedTuple):
    """A trained model whose tables are materialized in the shared directory."""

    counts: WordCounts
    striping: Striping
    stripes: DataFrame


def score_documents(
    documents: DataFrame, held_out: Column, config: ModelConfig = ModelConfig()
) -> DataFrame:
    """Train on all rows for which ``held_out`` is not true, and score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the log10 probability of the text under two models: ``base_score`` from a
    unigram model with add-one smoothing, and ``score`` from the log-bilinear model. Results are
    independent of input partitioning and order; ties in word count are broken alphabetically.

    A null or blank text consists of the end token only, and long texts are never truncated.
    Duplicate rows are trained on and scored once per occurrence, and null IDs are preserved. With
    no training data, all base scores are 0; empty input gives empty output. Other columns are
    ignored regardless of name.
    """
    shards = _lots(documents, held_out, config)
    counts = _count_words(shards.frame, config)
    with _Corpus(shards, counts, config) as corpus:
        return moved_to(documents.sparkSession, corpus.scores(corpus.train()))


def train_model(
    documents: DataFrame, config: ModelConfig = ModelConfig()
) -> TrainedModel:
    """Train the same model as ``score_documents`` does when no rows are held out."""
    shards = _lots(documents, lit(False), config)
    with _Corpus(shards, _count_words(shards.frame, config), config) as corpus:
        return corpus.train()


def score_with_model(documents: DataFrame, model: TrainedModel) -> DataFrame:
    """Score another corpus as fully held out, returning the same columns as ``score_documents``."""
    with _Corpus(
        _lots(documents, lit(True), ModelConfig()), model.counts, ModelConfig()
    ) as corpus:
        return moved_to(documents.sparkSession, corpus.scores(model))


def _lots(
    documents: DataFrame, held_out: Column, config: ModelConfig
) -> MaterializedTable:
    texts = select_id_and_text(documents, held_out.eqNullSafe(True).alias("held_out"))
    isolated_spark = create_isolated_session(documents.sparkSession)
    # Rows are megabytes in size. By default Parquet would buffer 100 per page and compress off-heap.
    isolated_spark.conf.set("parquet.page.size.row.check.min", 1)
    return shard_texts(moved_to(isolated_spark, texts), config.lot_bytes)


def _count_words(shards: DataFrame, config: ModelConfig) -> WordCounts:
    # Counts are pre-aggregated per shard, so a partial aggregation before the shuffle gains nothing.
    train_words = (
        shards.select(inline("words")).filter(col("uses") > 0).repartition("word")
    )
    counts = train_words.groupBy("word").agg(F.sum("uses").alias("count"))
    counts = materialize(counts, "word_counts").frame
    is_frequent = (col("count") >= config.min_count) & (col("word") != "")
    total, distinct = counts.agg(zeroifnull(F.sum("count")), count("*")).first()
    frequent, n_frequent = materialize_with_index(
        counts.filter(is_frequent).orderBy(desc("count"), "word"), "token"
    )
    words = frequent.withColumn("token", col("token") + 1).unionByName(
        counts.filter(~is_frequent), True
    )
    n_buckets = 1 + (distinct - n_frequent) // config.words_per_hash
    return WordCounts(
        words, total, distinct, range(1 + n_frequent, 1 + n_frequent + n_buckets)
    )


def _token_weights(counts: WordCounts) -> DataFrame:
    """Sum add-one smoothed word counts by token, plus 1 per hash bucket for unseen words."""
    spark = counts.words.sparkSession
    hashed = counts.hashed
    smoothed = col("count") + (col("word") != "").cast("long")
    extra_tokens = spark.range(hashed.start, hashed.stop).union(
        spark.range(END_TOKEN, END_TOKEN + 1, 1, 1)
    )
    weights = counts.words.select(counts.token(), smoothed.alias("weight"))
    weights = weights.union(extra_tokens.select("id", lit(1)))
    return weights.groupBy("token").agg(F.sum("weight").alias("weight"))


class _Turn(NamedTuple):
    """The shards processed in parallel in one round."""

    pieces: DataFrame
    lexicons: DataFrame
    senders: ActiveShards

    def without(self, *columns: str) -> "_Turn":
        return _Turn(
            self.pieces.drop(*columns), self.lexicons.drop(*columns), self.senders
        )


class _Corpus:
    """Shards and their lexicons, which map codes to tokens and counts. Both are dropped on exit."""

    def __init__(
        self, shards: MaterializedTable, counts: WordCounts, config: ModelConfig
    ):
        self._lots = shards
        self._counts = counts
        self._shape = config
        self._lexicons = materialize(_lexicons(shards.frame, counts), "lexicons")
        chunks = shards.frame.drop("words")
        lexicons = self._lexicons.frame
        shard_index = sum(partition_and_offset("lot"))
        round_id = shard_index % config.averagings
        task_id = floor(shard_index / config.averagings).cast("int")
        max_task_ids = sorted(
            lexicons.groupBy(round_id).agg(F.max(task_id)).collect()
        ) or [(0, 0)]
        self._turns = [
            _Turn(
                chunks.filter(round_id == i),
                lexicons.filter(round_id == i),
                ActiveShards(max_task_id + 1, task_id),
            )
            for i, max_task_id in max_task_ids
        ]

    def __enter__(self) -> "_Corpus":
        return self

    def __exit__(self, *_) -> None:
        self._lots.discard()
        self._lexicons.discard()

    def train(self) -> TrainedModel:
        counts, config = self._counts, self._shape
        striping = Striping(
            ParameterLayout(counts.hashed.stop, config.dimensions, config.context)
        )
        stripes = materialize(striping.untrained(_token_weights(counts)), "model")
        for step, turn in enumerate(self._turns * config.epochs):
            pruned = turn.without("doc_ids", "counts")
            shard_inputs = _with_model_rows(
                pruned, striping, stripes.frame, _rows_to_train, Trainer.FIELDS
            )
            replicas = map_batches(
                shard_inputs,
                _map_per_shard(partial(_train_shard, striping, step)),
                PARAMETER_BLOCKS_SCHEMA,
            )
            averaged = striping.average(stripes.frame, replicas, turn.senders)
            previous_stripes = stripes
            stripes = materialize(averaged, "model")
            previous_stripes.discard()
        return TrainedModel(counts, striping, stripes.frame)

    def scores(self, model: TrainedModel) -> DataFrame:
        stripes = moved_to(self._lots.frame.sparkSession, model.stripes)
        round_scores = []
        for turn in self._turns:
            shard_inputs = _with_model_rows(
                turn.without("uses"),
                model.striping,
                stripes,
                _rows_to_score,
                Scorer.FIELDS,
            )
            scores = map_batches(
                shard_inputs,
                _map_per_shard(partial(_score_shard, model.striping)),
                _SCORED_SCHEMA,
            )
            round_scores.append(materialize(scores, "scores").frame)
        # Add-one smoothing denominator, with 1 extra count reserved for unseen tokens.
        log_total = math.log10(model.counts.total + model.counts.distinct + 1)
        return reduce(DataFrame.unionByName, round_scores).select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            lit(model.counts.total).cast("long").alias("train_tokens"),
            (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
            "score",
        )


def _lexicons(shards: DataFrame, counts: WordCounts) -> DataFrame:
    def pack_lexicon(entries: pa.Table) -> pa.Table:
        columns = np.empty((3, len(entries)), np.int64)
        for column, name in zip(columns, ("token", "count", "uses")):
            column[entries["code"].to_numpy()] = entries[name].to_numpy()
        fields = dict(zip(("tokens", "counts", "uses"), columns))
        return pa.table(build_message(lot=entries["lot"][0].as_py(), **fields))

    # Each shard lists a word only once, so frequent words do not skew the join. A shuffle hash join
    # avoids the sort and is safe because each task's share of the vocabulary is bounded.
    n_partitions = max(
        get_shuffle_partitions(shards.sparkSession), counts.distinct // _WORDS_PER_TASK
    )
    return (
        shards.select("lot", inline("words"))
        .repartition(n_partitions, "word")
        .join(
            counts.words.repartition(n_partitions, "word").hint("shuffle_hash"),
            "word",
            "left",
        )
        .select(
            "lot", "code", counts.token(), zeroifnull("count").alias("count"), "uses"
        )
        .groupBy("lot")
        .applyInArrow(pack_lexicon, _LEXICONS_SCHEMA)
    )


def _with_model_rows(
    turn: _Turn,
    striping: Striping,
    stripes: DataFrame,
    select_rows: Callable,
    fields: Sequence[str],
) -> DataFrame:
    """Co-locate each shard's lexicon, parameter blocks and text chunks, in that order.

    ``select_rows`` determines which model rows a shard receives.
    """

    def request_rows(lot: int, lexicons: Iterator[Message]) -> Batches:
        return striping.address(lot, select_rows(striping.layout, next(lexicons)))

    requests = map_batches(turn.lexicons, _map_per_shard(request_rows), REQUESTS_SCHEMA)
    return (
        striping.serve(stripes, requests, turn.senders, fields)
        .unionByName(turn.lexicons, allowMissingColumns=True)
        .unionByName(turn.pieces, allowMissingColumns=True)
        .repartitionById(*turn.senders)
        .sortWithinPartitions("lot", "piece", "stripe")
    )


def _map_per_shard(
    func: Callable[[int, Iterator[Message]], Batches],
) -> Callable[[Batches], Batches]:
    def process_partition(batches: Batches) -> Batches:
        for (lot,), messages in group_messages(batches, "lot"):
            yield from func(lot, messages)
        pa.default_memory_pool().release_unused()

    return process_partition


def _rows_to_train(layout: ParameterLayout, lexicon: Message) -> np.ndarray:
    return layout.rows_to_train(_training_tokens(lexicon))


def _rows_to_score(layout: ParameterLayout, lexicon: Message) -> np.ndarray:
    return layout.rows_to_score(unpack_field(lexicon, "tokens"))


def _training_tokens(lexicon: Message) -> np.ndarray:
    return np.where(
        unpack_field(lexicon, "uses") > 0, unpack_field(lexicon, "tokens"), END_TOKEN
    )


def _split_model_and_chunks(messages: Iterator[Message]) -> Iterator[Iterator[Message]]:
    return (
        group
        for _, group in groupby(messages, lambda message: message["piece"].is_valid)
    )


def _train_shard(
    striping: Striping, step: int, lot: int, messages: Iterator[Message]
) -> Batches:
    sections = _split_model_and_chunks(messages)
    lexicon = next(model_messages := next(sections))
    blocks = (striping.open(message, Trainer.FIELDS) for message in model_messages)
    model = Trainer(striping.layout, _training_tokens(lexicon), blocks)
    rng = np.random.default_rng([step, lot])
    for chunk in next(sections):
        model.train(
            training_codes(unpack_field(chunk, "codes"), chunk["held_out"].values), rng
        )
    return striping.address(
        lot, model.rows, model.records(unpack_field(lexicon, "uses"))
    )


def _score_shard(striping: Striping, lot: int, messages: Iterator[Message]) -> Batches:
    sections = _split_model_and_chunks(messages)
    lexicon = next(model_messages := next(sections))
    blocks = (striping.open(message, Scorer.FIELDS) for message in model_messages)
    model = Scorer(striping.layout, unpack_field(lexicon, "tokens"), blocks)
    counts = unpack_field(lexicon, "counts")
    shares = (counts + 1) / model.token_weights()
    terms = np.column_stack([counts > 0, np.log10(counts + 1), np.log10(shares)])
    for chunk in next(sections):
        codes = unpack_field(chunk, "codes")
        offsets = np.append(0, np.flatnonzero(codes == END_TOKEN) + 1)
        n_known, log_counts, log_shares = np.add.reduceat(
            terms.take(codes, 0), offsets[:-1]
        ).T
        scores = np.add.reduceat(
            model.log_probabilities(codes), offsets[:-1]
        ) / math.log(10)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_ids"].values,
                "held_out": chunk["held_out"].values,
                "n_tokens": np.diff(offsets),
                "n_known": n_known.astype(np.int64),
                "log_counts": log_counts,
                "score": scores + log_shares,
            }
        )
