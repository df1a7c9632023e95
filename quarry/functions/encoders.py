"""Text encoders and the Arrow-batched UDFs that run them on executors.

An encoder has a name, a dimension and a ``factory`` that builds, once per
Python worker, a batch function from a list of texts to a float32 matrix.
Spark ships the factory, not a model object, so heavy models load on the
executors only.

``HashingEncoder`` is a deterministic stand-in for a sentence model: it counts
hashed words, so its similarity measures word overlap, not meaning.
``OnnxSentenceEncoder`` runs an exported sentence-transformer model (such as
all-MiniLM-L6-v2) with mean pooling and L2 normalisation; the model files
reach the executors as a broadcast.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_TOKEN_RE = re.compile("[a-z0-9\u0080-\U0010ffff]+")

MAX_CACHED_TOKENS = 200_000  # a worker computes the slots of rarer tokens again

BatchFn = Callable[[list], np.ndarray]


@dataclass(frozen=True)
class Encoder:
    name: str
    dim: int
    factory: Callable[[], BatchFn]


def _hashing_batch(dim: int) -> BatchFn:
    cache: dict[str, tuple[int, int]] = {}

    def encode(texts: list) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float32)
        for row, text in enumerate(texts):
            if text is None:
                continue
            for tok in _TOKEN_RE.findall(text.translate(_ASCII_LOWER)):
                slot = cache.get(tok)
                if slot is None:
                    if len(cache) >= MAX_CACHED_TOKENS:
                        cache.clear()
                    h = hashlib.md5(tok.encode("utf-8")).hexdigest()
                    slot = (int(h[:8], 16) % dim, 1 if h[8] < "8" else -1)
                    cache[tok] = slot
                out[row, slot[0]] += slot[1]
        return out

    return encode


def hashing_encoder(dim: int = 384) -> Encoder:
    """Word-hashing encoder: each token adds +1 or -1 at an MD5-chosen slot."""
    return Encoder(name=f"hashing-{dim}", dim=dim, factory=lambda: _hashing_batch(dim))


def onnx_sentence_encoder(files: Broadcast, name: str = "all-MiniLM-L6-v2", dim: int = 384,
                          max_length: int = 256, batch_size: int = 64) -> Encoder:
    """Sentence encoder from an exported transformer .

    ``files`` is a broadcast dict with the bytes of ``model.onnx`` and ``tokenizer.json``.

    Embeddings are the attention-masked mean of the last hidden states,
    normalised to unit length, as Sentence-BERT models produce them.
    """

    def factory() -> BatchFn:
        import onnxruntime as ort
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(bytes(files.value["tokenizer.json"]).decode("utf-8"))
        tokenizer.enable_truncation(max_length=max_length)
        tokenizer.enable_padding()
        options = ort.SessionOptions()
        options.intra_op_num_threads = 1
        session = ort.InferenceSession(bytes(files.value["model.onnx"]), options,
                                       providers=["CPUExecutionProvider"])
        input_names = {i.name for i in session.get_inputs()}

        def encode(texts: list) -> np.ndarray:
            out = np.zeros((len(texts), dim), dtype=np.float32)
            for start in range(0, len(texts), batch_size):
                part = ["" if t is None else t for t in texts[start:start + batch_size]]
                enc = tokenizer.encode_batch(part)
                ids = np.array([e.ids for e in enc], dtype=np.int64)
                mask = np.array([e.attention_mask for e in enc], dtype=np.int64)
                feeds = {"input_ids": ids, "attention_mask": mask}
                if "token_type_ids" in input_names:
                    feeds["token_type_ids"] = np.zeros_like(ids)
                hidden = session.run(None, feeds)[0]
                m = mask[:, :, None].astype(np.float32)
                pooled = (hidden * m).sum(axis=1) / np.clip(m.sum(axis=1), 1e-9, None)
                norms = np.linalg.norm(pooled, axis=1, keepdims=True)
                out[start:start + len(part)] = pooled / np.clip(norms, 1e-12, None)
            return out

        return encode

    return Encoder(name=name, dim=dim, factory=factory)


def embed_column(encoder: Encoder, text: Column | str) -> Column:
    """``array<float>`` embedding of a text column, computed in Arrow batches.

    The batch function is built once per task iterator, so a model loads once
    per Python worker process and batch, not per row.  A null text gives a
    null vector.
    """

    factory = encoder.factory

    @F.pandas_udf("array<float>")
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = factory()
        for texts in batches:
            values = texts.tolist()
            matrix = fn(values)
            rows = [None if v is None else matrix[i] for i, v in enumerate(values)]
            yield pd.Series(rows, dtype=object)

    return _embed(F.col(text) if isinstance(text, str) else text)
