"""Main text of HTML pages, by a recurrent labeller of text blocks.

A page is read as its sequence of text blocks. Each block becomes a vector of
hashed tag-path and word features, and a bidirectional LSTM in NumPy reads the
whole sequence both ways before it decides on each block, so a paragraph in a
comment section or sidebar is told from one in the article. The network is
trained on layouts made from the pages' own sentences.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlink.llm.layouts import made_page
from bizlink.llm.pages import Block, text_blocks
from bizlink.llm.words import word_hashes
from bizlink.sources.tables import read_table

PATH, WORDS, SHAPE, HIDDEN = 256, 64, 6, 16
INPUT = PATH + WORDS + SHAPE


def _path_vector(path: tuple[str, ...], known: dict) -> np.ndarray:
    out = known.get(path)
    if out is None:
        names = [name for label in path for name in label.split()]
        last = path[-1].split()[0] if path else ""
        hashes, _ = word_hashes(pa.array([" ".join([*names, f"last:{last}"])]))
        out = np.zeros(PATH, np.float32)
        out[(hashes % np.uint64(PATH)).astype(np.int64)] = 1
        if len(known) < 50_000:
            known[path] = out
    return out


def block_features(blocks: list[Block], known: dict) -> np.ndarray:
    """One row per block: tags, class words, hashed words, length, links and sentence marks."""
    out = np.zeros((len(blocks), INPUT), np.float32)
    if not blocks:
        return out
    hashes, offsets = word_hashes(pa.array([b.text for b in blocks]))
    counts = np.diff(offsets)
    cells = np.repeat(np.arange(len(blocks)), counts) * WORDS + (hashes % np.uint64(WORDS)).astype(np.int64)
    held = np.bincount(cells, minlength=len(blocks) * WORDS).reshape(-1, WORDS)
    out[:, PATH:PATH + WORDS] = 0.1 * held / np.sqrt(np.maximum((held * held).sum(1, keepdims=True), 1))
    for row, block, n in zip(out, blocks, counts.tolist(), strict=True):
        row[:PATH] = _path_vector(block.path, known)
        row[-SHAPE:] = (np.log1p(n) / 5, min(1, block.links / len(block.text)), block.text[-1] in ".!?",
                        n < 4, len(block.path) / 10, 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Labeller:
    """Bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.w = {f"{d}{n}": (rng.standard_normal(s) * k).astype(np.float32) for d in "fb" for n, s, k in
                  (("x", (INPUT, 4 * HIDDEN), 0.08), ("h", (HIDDEN, 4 * HIDDEN), 0.2), ("c", (4 * HIDDEN,), 0.0))}
        for d in "fb":
            self.w[f"{d}c"][HIDDEN:2 * HIDDEN] = 1
        self.w |= {"o": (rng.standard_normal(2 * HIDDEN) * 0.2).astype(np.float32), "oc": np.zeros(1, np.float32)}

    def _pass(self, x: np.ndarray, mask: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        """Hidden states of one direction; x is steps by pages by inputs."""
        steps, pages, _ = x.shape
        gates = x.reshape(-1, INPUT) @ self.w[f"{d}x"] + self.w[f"{d}c"]
        gates = gates.reshape(steps, pages, -1)
        h = c = np.zeros((pages, HIDDEN), np.float32)
        out = np.zeros((steps, pages, HIDDEN), np.float32)
        for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
            z = gates[t] + h @ self.w[f"{d}h"]
            ifo, g = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = ifo[:, :HIDDEN], ifo[:, HIDDEN:2 * HIDDEN], ifo[:, 2 * HIDDEN:]
            m = mask[t][:, None]
            new = (f * c + i * g) * m
            if keep is not None:
                keep.append((t, h, c, i, f, o, g, new, m))
            c = new
            h = o * np.tanh(c) * m
            out[t] = h
        return out

    def scores(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        both = [self._pass(x, mask, d, keep.setdefault(d, []) if keep is not None else None) for d in "fb"]
        hidden = np.concatenate(both, axis=2)
        if keep is not None:
            keep["hidden"] = hidden
        return _sigmoid(hidden @ self.w["o"] + self.w["oc"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        keep: dict = {}
        error = (self.scores(x, mask, keep) - wanted) * mask / mask.sum()
        out = {"o": np.einsum("tp,tph->h", error, keep["hidden"]), "oc": error.sum(keepdims=True)[0]}
        for k, d in enumerate("fb"):
            up = error[:, :, None] * self.w["o"][k * HIDDEN:(k + 1) * HIDDEN]
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            dz = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            out[f"{d}h"] = np.zeros_like(self.w[f"{d}h"])
            for t, h, c, i, f, o, g, new, m in reversed(keep[d]):
                dh = (dh + up[t]) * m
                squashed = np.tanh(new)
                dc = (dc + dh * o * (1 - squashed**2)) * m
                dz[t] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o),
                                        dc * i * (1 - g**2)], axis=1)
                out[f"{d}h"] += h.T @ dz[t]
                dh, dc = dz[t] @ self.w[f"{d}h"].T, dc * f
            flat = dz.reshape(-1, 4 * HIDDEN)
            out[f"{d}x"], out[f"{d}c"] = x.reshape(-1, INPUT).T @ flat, flat.sum(0)
        return out

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 14, batch: int = 32, rate: float = 0.01) -> None:
        """Adam on mean cross-entropy; pages of like length go together."""
        pages = sorted(pages, key=lambda p: len(p[0]))
        groups = [_padded([p[0] for p in pages[k:k + batch]], [p[1] for p in pages[k:k + batch]])
                  for k in range(0, len(pages), batch)]
        first, second = ({n: np.zeros_like(v) for n, v in self.w.items()} for _ in range(2))
        rng, step = random.Random(2), 0
        for epoch in range(epochs):
            rng.shuffle(groups)
            for x, mask, wanted in groups:
                step += 1
                for n, g in self.gradients(x, mask, wanted).items():
                    g = np.clip(g, -1, 1)
                    first[n] = 0.9 * first[n] + 0.1 * g
                    second[n] = 0.99 * second[n] + 0.01 * g * g
                    self.w[n] = self.w[n] - rate * (1 - epoch / epochs) * (first[n] / (1 - 0.9**step)) / (
                        np.sqrt(second[n] / (1 - 0.99**step)) + 1e-6)


def _padded(features: list[np.ndarray], labels: list[np.ndarray] | None = None) -> tuple[np.ndarray, ...]:
    steps = max(1, *(len(f) for f in features))
    x = np.zeros((steps, len(features), INPUT), np.float32)
    mask, wanted = (np.zeros((steps, len(features)), np.float32) for _ in range(2))
    for k, f in enumerate(features):
        x[:len(f), k], mask[:len(f), k] = f, 1
        if labels is not None:
            wanted[:len(f), k] = labels[k]
    return x, mask, wanted


def train_labeller(pages: list[str], layouts: int = 2500, seed: int = 3) -> Labeller:
    """Train on ``layouts`` made pages whose sentences come from the given ones."""
    rng = random.Random(seed)
    sentences = [s.strip() for page in pages for b in text_blocks(page) for s in b.text[:5000].split(". ") if s.strip()]
    sentences = sentences or ["Some plain words."]
    known: dict = {}
    examples = []
    for _ in range(layouts):
        parts = made_page(rng, lambda: rng.choice(sentences)[:400].replace("<", " ").replace("&", " ") + ".")
        inside = [text_blocks(part) for part, _ in parts]
        labels = np.array([own for (_, own), blocks in zip(parts, inside, strict=True) for _ in blocks], np.float32)
        blocks = text_blocks("".join(part for part, _ in parts))
        if len(blocks) == len(labels):
            examples.append((block_features(blocks, known), labels))
    model = Labeller()
    model.fit(examples)
    return model


def main_texts(model: Labeller, pages: list[str], known: dict) -> list[tuple[str, int, int]]:
    """Text of the article blocks, how many there are, and how many blocks the page has."""
    blocks = [text_blocks(page) for page in pages]
    out: list[tuple[str, int, int]] = [("", 0, 0)] * len(pages)
    order = sorted((k for k, b in enumerate(blocks) if b), key=lambda k: len(blocks[k]))
    while order:
        # Pages of like length are read together, at most about 20,000 blocks at once.
        count = max(1, min(128, 20_000 // len(blocks[order[min(127, len(order) - 1)]])))
        part, order = order[:count], order[count:]
        x, mask, _ = _padded([block_features(blocks[k], known) for k in part])
        scores = model.scores(x, mask)
        for column, k in enumerate(part):
            chosen = [b.text for b, s in zip(blocks[k], scores[:, column], strict=False) if s >= 0.5]
            out[k] = " ".join(chosen), len(chosen), len(blocks[k])
    return out


def _extract(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows = main_texts(model, [x or "" for x in batch.column(2).to_pylist()], known)
                texts, kept, blocks = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64()), pa.array(kept, pa.int32()), pa.array(blocks, pa.int32())],
                    names=["page_id", "url", "text", "n_chars", "n_kept", "n_blocks"])

    return run


def extract_main_text(pages: DataFrame, training_pages: int = 100) -> DataFrame:
    """Article text of every page, without what stands around it.

    ``pages`` has page_id, url and html. The labeller is trained on sentences
    of at most ``training_pages`` pages, picked by a hash of page_id. Returns
    page_id, url, text, n_chars, n_kept (article blocks) and n_blocks. A null
    or empty page gives an empty text. Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    picked = (rows.where("html is not null").select("page_id", F.xxhash64("page_id").alias("h"), "html")
              .orderBy("h", "page_id").limit(training_pages).select("html").collect())
    model = pages.sparkSession.sparkContext.broadcast(train_labeller([r[0] for r in picked]))
    return rows.mapInArrow(_extract(model), "page_id bigint, url string, text string, n_chars bigint, n_kept int, n_blocks int")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))
