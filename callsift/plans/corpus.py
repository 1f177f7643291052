"""Build the review corpus in three stored layers: raw, clean and train-ready."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from callsift.operators.cleaning import clean_reviews, deduplicate_texts
from callsift.operators.lengths import with_token_count
from callsift.operators.quality import GATES, GateResult, apply_gate
from callsift.operators.splitting import SEED, stratified_split
from callsift.runtime import local_frame
from callsift.sources.file_tree import Delivery
from callsift.sources.tables import SCHEMAS, read_parquet
from callsift.sources.workspace import StoredTable, Workspace

LAYER_SCHEMAS = {
    "raw": SCHEMAS["raw_reviews"],
    "clean": f"{SCHEMAS['raw_reviews']}, text_clean string, split string",
    "train_ready": f"{SCHEMAS['raw_reviews']}, text_clean string, split string, token_count int",
}
LAYERS = tuple(LAYER_SCHEMAS)


@dataclass(frozen=True)
class CorpusLayers:
    """Builds the layers under ``layers/`` in a workspace, each from its stored upstream layer.

    Set ``raw_path`` to start from an external raw layer.
    """

    workspace: Workspace
    seed: int = SEED
    raw_path: str | None = None

    def table(self, layer: str) -> StoredTable:
        if layer == "raw" and self.raw_path:
            return StoredTable(self.workspace.spark, self.raw_path)
        return self.workspace.table(f"layers/{layer}")

    def read(self, layer: str, spread: bool = False) -> DataFrame:
        """Read a stored layer with its declared schema."""
        table = self.table(layer)
        if not table.exists():
            raise FileNotFoundError(f"the {layer} layer has not been built")
        return read_parquet(
            self.workspace.spark, table.path, LAYER_SCHEMAS[layer], spread
        )

    def write_raw(self, source: Delivery) -> None:
        """Ingest labelled text files from a directory tree into the raw layer."""
        if self.raw_path:
            raise ValueError(
                "a raw layer that lies elsewhere is only read, never written"
            )
        self.table("raw").replace(source.read(self.workspace.spark))

    def write_clean(self) -> None:
        """Strip markup, drop invalid rows and deduplicate texts."""
        clean_df = clean_reviews(self.read("raw", spread=True))
        self.table("clean").replace(deduplicate_texts(clean_df))

    def write_train_ready(self) -> None:
        """Split 80/10/10 stratified by label, count tokens and write partitioned by split."""
        clean_df = self.read("clean")
        split_df = with_token_count(
            stratified_split(clean_df, ["text_clean"], self.seed), "text_clean"
        )
        # A partitioned write of an empty DataFrame creates no files, so the schema would be lost.
        self.table("train_ready").replace(
            split_df, [] if clean_df.isEmpty() else ["split"]
        )

    def gate(self, layer: str, rows_read: int | None = None) -> GateResult:
        """Run a stored layer's quality gate and record the result with input and output row counts.

        The upstream layer is only counted if ``rows_read`` is not provided.
        """
        result = apply_gate(self.table(layer).read(), GATES[layer])
        if rows_read is None:
            layer_index = LAYERS.index(layer)
            rows_read = (
                self.read(LAYERS[layer_index - 1]).count()
                if layer_index
                else result.n_rows
            )
        self.workspace.record(
            f"gates/{layer}",
            passed=result.passed,
            rows_read=rows_read,
            **asdict(result),
        )
        return result

    def build(
        self, source: Delivery | None = None, layers: Sequence[str] = LAYERS
    ) -> list[GateResult]:
        """Write and validate the layers in order, stopping at the first failed quality gate.

        Pass a subset of ``layers`` to rebuild only those. Only the raw layer requires a ``source``.
        """
        if "raw" in layers and source is None:
            raise ValueError("the raw layer needs a delivery to read")
        writers = {
            "raw": lambda: self.write_raw(source),
            "clean": self.write_clean,
            "train_ready": self.write_train_ready,
        }
        gate_results = []
        for layer in layers:
            writers[layer]()
            gate_results.append(
                self.gate(layer, gate_results[-1].n_rows if gate_results else None)
            )
            if not gate_results[-1].passed:
                break
        return gate_results


def build_summary(spark: SparkSession, gate_results: Sequence[GateResult]) -> DataFrame:
    """Return each layer's build status and row counts, marking layers not run as skipped."""
    stats_by_layer = {
        result.layer: (
            "passed" if result.passed else "failed",
            result.n_rows,
            result.n_positive,
        )
        for result in gate_results
    }
    rows = [
        (layer, *stats_by_layer.get(layer, ("skipped", None, None))) for layer in LAYERS
    ]
    return local_frame(
        spark, rows, "layer string, status string, n_rows bigint, n_positive bigint"
    )
