"""Per-task size limits.

Work that exceeds a limit is split across more tasks using the same algorithm, so results differ at most by
floating-point rounding in sums. Each limit can be overridden through the Spark configuration.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be at least 1, not {value}")
        return value


# Maximum measured size of a table that is broadcast to avoid shuffling rows containing vectors.
BROADCAST_BYTES = Limit("spark.affinity.broadcastBytes", 128 << 20)
ROW_OVERHEAD_BYTES = 64

# Maximum rows a task writes when replicating its input rows; 200 MB at rank 50.
COPIED_ROWS = Limit("spark.affinity.copiedRows", 500_000)

# Maximum query and candidate vectors per scoring tile; about 40 MB combined at rank 50.
TILE_QUERIES = Limit("spark.affinity.tile.queries", 32_768)
TILE_CANDIDATES = Limit("spark.affinity.tile.candidates", 65_536)

# Maximum replicated vectors in a search's shuffle files at any one time; 10 GB at rank 50.
SEARCH_SHIPPED_ROWS = Limit("spark.affinity.search.shippedRows", 25_000_000)

# Maximum pairs scored by a tiled search. Larger searches use a sweep, which scans stored blocks instead of
# shuffling replicated vectors.
SEARCH_TILED_PAIRS = Limit("spark.affinity.search.tiledPairs", 10_000_000_000)

# Maximum queries and excluded pairs a sweep task holds in memory, and candidates it scans block by block.
SWEEP_QUERIES = Limit("spark.affinity.sweep.queries", 65_536)
SWEEP_EXCLUSIONS = Limit("spark.affinity.sweep.exclusions", 2_500_000)
SWEEP_CANDIDATES = Limit("spark.affinity.sweep.candidates", 3_000_000)

# Maximum vectors in each of the two blocks a task compares within a hash bucket; 40 MB at rank 50.
HASHED_BLOCK_VECTORS = Limit("spark.affinity.hashing.blockVectors", 100_000)

# Maximum values (ratings times vector dimension) per least-squares task; 320 MB if no two ratings
# share a vector. The slice limit caps how many ratings of one user or movie are kept together.
SOLVER_BLOCK_VALUES = Limit("spark.affinity.solver.blockValues", 40_000_000)
SOLVER_SLICE_RATINGS = Limit("spark.affinity.solver.sliceRatings", 300_000)

# Maximum ratings per least-squares task at any dimension, since each also needs an id and several indices.
SOLVER_BLOCK_RATINGS = Limit("spark.affinity.solver.blockRatings", 800_000)

# Maximum size of the user vectors a task holds in memory while predicting ratings.
SCORING_BLOCK_BYTES = Limit("spark.affinity.scoring.blockBytes", 96 << 20)

# Maximum top ratings on each side of a tile when counting movie or user co-occurrences.
OVERLAP_TILE_ROWS = Limit("spark.affinity.overlap.tileRows", 1_000_000)

# Maximum partial cluster sums collected directly; above this they are first aggregated with a shuffle.
KMEANS_FETCHED_SUMS = Limit("spark.affinity.kmeans.fetchedSums", 20_000)

# Maximum edges a task merges into connected components at a time.
COMPONENT_LINKS = Limit("spark.affinity.components.links", 1_000_000)

# Maximum change sets a versioned table accumulates before the latest ones are compacted into one.
TABLE_CHANGE_SETS = Limit("spark.affinity.table.changeSets", 16)

# Maximum input size per micro-batch, for streams whose result does not depend on batch boundaries.
BATCH_BYTES = Limit("spark.affinity.stream.batchBytes", 64 << 30)

# Genres are inlined into expressions and cannot be split across tasks, so exceeding this limit is an error.
GENRES = Limit("spark.affinity.genres", 100_000)
