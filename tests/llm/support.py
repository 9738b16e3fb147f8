"""Test data builders, edge-case inputs and reference implementations of the operators."""

from __future__ import annotations

import random
import re
import struct
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agendario.llm.vocabularies import TRAINING_TOKENIZER, vocabulary_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "trailing spaces  ",
    "it's 'twas we'll they'RE o''d 've'",
    "a  b\n\nc  d  e\x85f\x1cg 　",
    "naïve Ωμέγα 漢字かな 🙂👍🏽 ٣٤٥ Ⅷ½ é",
    "nul\x00inside <|endoftext|> 12,345.678",
    "repeated row",
    "repeated row",
    "x" * 30_000,
    "many short words, " * 20_000,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id ids node score spans start group blob cell vector tokens count kept row".split()
)


def make_documents(
    spark: SparkSession, texts: Sequence, ids=None, **extra_columns
) -> DataFrame:
    """Build a documents DataFrame from texts. Ids default to a sequence starting at 0."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    string_columns = {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    columns = {"doc_id": ids, "text": pa.array(texts, pa.string()), **string_columns}
    return spark.createDataFrame(pa.table(columns))


def make_embeddings(
    spark: SparkSession, vectors: Sequence, labels=None, ids=None
) -> DataFrame:
    """Build an embeddings DataFrame from vectors. Labels default to 0."""
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
        "label": pa.array([0] * len(vectors) if labels is None else labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def read_parquet_rows(directory: str, table: str) -> list[dict]:
    return pq.read_table(f"{directory}/{table}.parquet").to_pylist()


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na re si to vu"
) -> str:
    """Generate reproducible synthetic text from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


@cache
def tokenizer(name: str = TRAINING_TOKENIZER) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(vocabulary_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def reference_tokenize(
    text: str | None, end_id: int, name: str = TRAINING_TOKENIZER
) -> bytes:
    return pack_token_ids(
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]
    )


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest id in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_text_groups(texts: dict[int, str | None]) -> list[dict]:
    """Compute near-duplicate groups from the exact Jaccard similarity of all pairs."""
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if (n_shared := len(left & right))
        and 100 * n_shared >= 75 * (len(left) + len(right) - n_shared)
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in find_connected_components(shingles, edges).items()
    ]


def random_unit_vectors(seed: int, count: int, dim: int = 32) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
