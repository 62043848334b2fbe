"""Language identification by a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
# Windows per language that the network is fitted on; every window of every text is classified.
SAMPLE_PER_LANGUAGE = 1500
UNKNOWN = "und"
# Windows that pass through the network together.
BATCH = 32
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


@dataclass
class ByteNetwork:
    """Filters of several widths, the maximum of each over a window, and softmax over languages.

    ``filters[j, b]`` is what byte ``b`` at place ``j`` of a filter adds to
    every filter; places beyond a filter's width stay zero.
    """

    languages: list[str]
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per window and filter the highest response and where it starts."""
        span = windows.shape[1] - len(self.filters) + 1
        response = self.filters[0][windows[:, :span]]
        for j in range(1, len(self.filters)):
            response += self.filters[j][windows[:, j : j + span]]
        at = response.argmax(1) if span else None
        return np.take_along_axis(response, at[:, None], 1)[:, 0], at

    def highest(self, windows: np.ndarray) -> np.ndarray:
        span = windows.shape[1] - len(self.filters) + 1
        response = np.take(self.filters[0], windows[:, :span], axis=0)
        for j in range(1, len(self.filters)):
            response += np.take(self.filters[j], windows[:, j : j + span], axis=0)
        return response.max(1)

    def softmax(self, highest: np.ndarray) -> np.ndarray:
        logits = np.maximum(highest + self.bias, 0) @ self.weights + self.offset
        e = np.exp(logits - logits.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.softmax(self.highest(windows[i : i + BATCH])) for i in range(0, len(windows), BATCH)])


def text_windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The whole text as rows of ``WINDOW`` bytes, A-Z lower-cased, and the bytes of text in each row."""
    n = -(-len(text) // WINDOW)
    rows = np.frombuffer(text.translate(LOWER).ljust(n * WINDOW, b" "), np.uint8).reshape(n, WINDOW)
    sizes = np.full(n, WINDOW)
    sizes[-1] = len(text) - WINDOW * (n - 1)
    return rows, sizes


def fit_network(texts: list[str], languages: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit by Adam on the cross-entropy of single windows."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    windows = np.concatenate([text_windows(t.encode()[:WINDOW] or b" ")[0] for t in texts])
    labels = np.searchsorted(names, languages)
    places, features = max(WIDTHS), FILTERS * len(WIDTHS)
    mask = np.repeat(np.arange(places)[:, None] < np.array(WIDTHS), FILTERS, axis=1)[:, None, :]
    net = ByteNetwork(
        names,
        (rng.normal(0, 0.3, (places, 256, features)) * mask).astype(np.float32),
        np.zeros(features, np.float32),
        rng.normal(0, 0.2, (features, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    params = [net.filters, net.bias, net.weights, net.offset]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    columns = np.arange(features)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), batch):
            x, y = windows[order[i : i + batch]], labels[order[i : i + batch]]
            highest, at = net.pooled(x)
            hidden = np.maximum(highest + net.bias, 0)
            error = net.softmax(highest)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.weights.T) * (hidden > 0)
            filters = np.zeros_like(net.filters)
            for j in range(places):
                np.add.at(filters[j], (np.take_along_axis(x, at + j, 1), columns), back)
            step += 1
            for p, g, m, v in zip(params, [filters * mask, back.sum(0), hidden.T @ error, error.sum(0)], first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def train_language_network(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Fit the network on a sample of ``labelled`` (``doc_id, text, lang``); None when no row has text and language.

    The sample holds about ``per_language`` rows of each language, chosen by a
    hash of ``doc_id``, and one passage from a hashed place of each text.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND text != ''").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    steps = 1_000_000
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(steps))
    wanted = F.lit(0)
    for lang, n in counts.items():
        wanted = F.when(F.col("lang") == lang, int(min(steps, steps * per_language / n) + 1)).otherwise(wanted)
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1)))
    sample = (
        rows.where(draw < wanted)
        .select("doc_id", "lang", F.substring("text", (start + 1).cast("int"), F.lit(WINDOW)).alias("text"))
        .limit(2 * per_language * len(counts))
        .toPandas()
        .sort_values(["doc_id", "lang", "text"])
    )
    return fit_network(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None


def identify_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every row, from its whole text.

    The text is cut into windows of fixed length and the network's
    probabilities are averaged, weighted by the bytes of text in each window.
    ``lang_pred`` is ``und`` with score 0 when the text is NULL or has no
    letter, or without a network. Columns of ``docs`` with these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kept = docs.drop("lang_pred", "score")
    columns = kept.columns

    def predict(text: str) -> tuple[str, float]:
        windows, sizes = text_windows(text.encode())
        mean = sizes @ shared.value.probabilities(windows) / sizes.sum()
        best = int(mean.argmax())
        return shared.value.languages[best], min(1.0, float(mean[best]))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                lettered = part.column(len(columns)).to_pylist()
                found = [
                    predict(t.as_py()) if has_letter and shared.value else (UNKNOWN, 0.0)
                    for t, has_letter in zip(part.column("text"), lettered)
                ]
                names, scores = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*columns, "lang_pred", "score"]
                )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has letter")
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.select("*", has_letter).mapInArrow(classify, schema)
