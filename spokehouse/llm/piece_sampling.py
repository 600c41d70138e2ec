"""Sample distinct SentencePiece segmentations of whole texts for subword regularisation, and decode them to text.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples k of them without
replacement. A* search finds the top k without enumerating the rest: the maximum perturbed value of a set of paths is
itself Gumbel-distributed, so it can be sampled for the whole set and then assigned to one path. Texts are sampled
independently, so the job runs in a single pass without a shuffle.

See Kool, van Hoof and Welling, "Stochastic beams and where to find them" (2019), and Maddison, Tarlow and Minka,
"A* sampling" (2014).
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import list_column
from spokehouse.llm.columns import select_inputs, select_outputs
from spokehouse.llm.piece_lattice import Lattice, PieceVocabulary
from spokehouse.llm.tasks import Columns, iter_chunks, map_partitions, replace_columns

# Bytes of text per lattice. Larger chunks deduplicate more words but use more memory.
LATTICE_BYTES = 2**20

_SAMPLE_SCHEMA = "doc_id bigint, sample int, ids array<int>, log_probability double, log_inclusion double, lossless boolean"


def sample_segmentations(
    docs: DataFrame, model_file: str, k: int = 2, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample `k` distinct segmentations for each row of `docs` (doc_id, text), or all of them if there are fewer.

    A smaller `alpha` gives more diverse samples. Results depend only on `seed`, the doc_id and the text, not on
    partitioning or task retries. Returns one row per segmentation:

    - sample: the zero-based index in sampling order; ids: the piece ids, without BOS and EOS tokens;
    - log_probability: the log probability of being sampled first; log_inclusion: the log probability of being in the
      top `k`, given the perturbed value of the best excluded segmentation. Weighting samples by the ratio of the two
      probabilities gives unbiased estimates;
    - lossless: whether the ids decode to the original text.

    A null or empty text has one segmentation, with no ids. Texts are never truncated. A null doc_id is treated like
    any other key, and duplicate rows get the same samples. Noise breaks all ties. Empty input gives an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    input_df = select_inputs(docs, doc_id="bigint", text="string").fillna({"text": ""})
    vocabulary = docs.sparkSession.sparkContext.broadcast(PieceVocabulary(model_file))
    seeded_df = input_df.withColumn("row_seed", F.xxhash64(F.lit(seed), "doc_id"))
    return map_partitions(
        seeded_df, partial(_sample_partition, vocabulary, k, alpha), _SAMPLE_SCHEMA
    )


def decode_pieces(
    encoded_df: DataFrame, model_file: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Decode each row of `encoded_df` (doc_id, ids) to (doc_id, text).

    A null array decodes to a null text. Control ids, null elements and out-of-vocabulary ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD. Rows are independent, so duplicates, null doc_ids and empty input are allowed.
    """
    vocabulary = encoded_df.sparkSession.sparkContext.broadcast(
        PieceVocabulary(model_file)
    )
    input_df = select_inputs(encoded_df, carry, doc_id="bigint", ids="array<int>")
    decoded_df = replace_columns(
        input_df,
        ["ids"],
        lambda ids: {"text": vocabulary.value.decode(ids)},
        "text binary",
    )
    return select_outputs(
        decoded_df.withColumn("text", F.make_valid_utf8(F.col("text").cast("string"))),
        ["doc_id", "text"],
        carry,
    )


def _sample_partition(
    vocabulary: Broadcast, k: int, alpha: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text", LATTICE_BYTES):
        yield from _sample_chunk(vocabulary.value, k, alpha, chunk)


def _sample_chunk(
    vocabulary: PieceVocabulary, k: int, alpha: float, chunk: pa.RecordBatch
) -> Iterator[Columns]:
    """Run the searches for all texts in lockstep, so that each round needs only one lattice traversal."""
    lattice = Lattice(vocabulary, chunk["text"], alpha)
    draws = np.zeros(lattice.text_offsets[-1])
    seeds = chunk["row_seed"].to_numpy().view(np.uint64).tolist()
    searches = [
        _Search(lattice, draws[a:b], seed)
        for (a, b), seed in zip(pairwise(lattice.text_offsets), seeds)
    ]

    samples = []
    for _ in range(k):
        rows = [row for row, search in enumerate(searches) if search.aim()]
        edges, offsets = lattice.walk(draws)
        log_probabilities = [
            searches[row].arrive(edges[offsets[row] : offsets[row + 1]]) for row in rows
        ]
        samples.append(
            (
                np.array(rows, np.int64),
                list_column(lattice.piece.take(edges), offsets),
                log_probabilities,
            )
        )

    for sample_index, (rows, ids, log_probabilities) in enumerate(samples):
        yield {
            "doc_id": chunk["doc_id"].take(rows),
            "sample": np.full(len(rows), sample_index),
            "ids": ids if len(rows) == len(ids) else ids.take(rows),
            "log_probability": log_probabilities,
            "log_inclusion": [
                searches[row].log_inclusion(value)
                for row, value in zip(rows, log_probabilities)
            ],
            "lossless": pc.equal(
                vocabulary.decode(ids), chunk["text"].cast(pa.binary())
            ).take(rows),
        }


@dataclass(order=True)
class _Branches:
    """The paths that share a prefix with an emitted path, then diverge along an edge that no emitted path has taken.

    `masses` holds their probability mass per divergence step, starting at `first_step` and relative to `log_base`.
    """

    negated_value: float
    path: np.ndarray = field(compare=False)
    first_step: int = field(compare=False)
    log_base: float = field(compare=False)
    masses: np.ndarray = field(compare=False)
    taken: set[tuple[int, int]] = field(compare=False, default_factory=set)


class _Search:
    """A* search for one text. The agenda is a priority queue of disjoint path sets, by maximum perturbed value."""

    def __init__(self, lattice: Lattice, draws: np.ndarray, seed: int):
        self._lattice = lattice
        self._draws = draws
        self._random = np.random.default_rng(seed)
        self._agenda: list[_Branches] | None = None
        self._value = self._random.gumbel()
        self._fixed_steps = 0

    def aim(self) -> bool:
        """Set the draws so that the next traversal finds the best path not yet emitted. Return False if none remain."""
        self._random.random(out=self._draws)
        if self._agenda is None:
            self._agenda = []
            return True
        if not self._agenda:
            return False
        lattice = self._lattice
        best = heapq.heappop(self._agenda)
        branch_index = self._choose(best.masses)
        step = best.first_step + branch_index
        best.taken.add((step, best.path[step]))
        candidate_edges = [
            edge
            for edge in lattice.rivals(best.path[step])
            if (step, edge) not in best.taken
        ]
        edge_masses = lattice.width[candidate_edges]
        choice = self._choose(edge_masses)

        prefix = np.append(best.path[:step], candidate_edges[choice])
        lengths = lattice.length[prefix]
        self._draws[lengths.cumsum() - lengths] = lattice.floor[prefix]
        self._value, self._fixed_steps = -best.negated_value, len(prefix)

        best.taken.add((step, candidate_edges[choice]))
        total_mass, edge_masses[choice] = edge_masses.sum(), 0
        best.masses[branch_index] *= edge_masses.sum() / total_mass
        self._schedule(best)
        return True

    def arrive(self, path: np.ndarray) -> float:
        """Add the branches of the traversed `path` to the agenda and return the path's log probability."""
        probs = self._lattice.width.take(path)
        log_probs = np.log(probs)
        suffix_probs = probs[self._fixed_steps :]
        masses = 1 - suffix_probs
        masses[1:] *= suffix_probs[:-1].cumprod()
        self._schedule(
            _Branches(
                0.0,
                path,
                self._fixed_steps,
                log_probs[: self._fixed_steps].sum(),
                masses,
            )
        )
        return float(log_probs.sum())

    def log_inclusion(self, log_probability: float) -> float:
        """Return the log probability that a path's perturbed value exceeds that of the best path not yet emitted."""
        if not self._agenda:
            return 0.0
        margin = log_probability + self._agenda[0].negated_value
        return (
            margin
            if margin < -30
            else math.log(-math.expm1(-math.exp(min(margin, 30))))
        )

    def _schedule(self, branches: _Branches) -> None:
        """Sample the maximum perturbed value of a non-empty set, truncated at the current path's, and enqueue it."""
        if mass := branches.masses.sum():
            untruncated = self._random.gumbel(branches.log_base + math.log(mass))
            branches.negated_value = np.logaddexp(-self._value, -untruncated)
            heapq.heappush(self._agenda, branches)

    def _choose(self, masses: np.ndarray) -> int:
        cumulative = masses.cumsum()
        return int(
            cumulative.searchsorted((1 - self._random.random()) * cumulative[-1])
        )
