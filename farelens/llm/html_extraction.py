"""Main text extraction (boilerplate removal) for web pages, using a recurrent sequence labeller.

As in BoilerNet (Leonhardt, Anand and Khosla, WWW 2020), a page is modelled as a sequence of leaf
blocks. Each block is encoded as tag path, hashed word and structural features, and a bidirectional
LSTM labels every block using the whole page as context.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from farelens.llm.arrays import (
    concat_ranges,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from farelens.llm.bilstm import Batch, BiLstm
from farelens.llm.frames import make_text_udf
from farelens.llm.hashing import hash_words
from farelens.llm.html_blocks import (
    PATH_TAGS,
    ROLE_WORDS,
    Block,
    extract_leaf_blocks,
    markup_labels,
)
from farelens.llm.page_layouts import SyntheticPageGenerator
from farelens.llm.sampling import SampleLimit, sample_texts
from farelens.workspace import share

DEFAULT_SAMPLE = SampleLimit(rows=300, text_bytes=4 * 2**20)

_PATH_SLOTS = [
    *(("role", role) for role in ROLE_WORDS),
    *((position, tag) for position in ("above", "leaf") for tag in PATH_TAGS),
]
_SLOT_BY_FEATURE = {feature: slot for slot, feature in enumerate(_PATH_SLOTS)}
_WORD_SLOTS = 128
_SHAPE_SLOTS = 12
_NUM_FEATURES = len(_PATH_SLOTS) + _WORD_SLOTS + _SHAPE_SLOTS

_SLICE_BYTES = 2**21
_BLOCKS_PER_BATCH = 2**13
_PAGES_PER_BATCH = 32
# Backpropagation through time is truncated to this many blocks.
_TRAINING_BLOCKS = 200
# Fractions of training pages with all role features masked, and with all but the content role
# masked. The latter forces the model to detect boilerplate inside the main text by its structure.
_UNMARKED_SHARE, _ONLY_CONTENT_SHARE = 0.35, 0.2

Page = list[Block]


def fit_block_labeller(
    pages: DataFrame,
    sample_limit: SampleLimit = DEFAULT_SAMPLE,
    num_layouts: int = 600,
    steps: int = 300,
) -> BiLstm:
    """Train a block labeller on up to `sample_limit` of the `html` column, without manual labels.

    Weak labels come from pages whose markup identifies the main text, and from `num_layouts`
    synthetic pages built from the sampled text. Role features are often masked during training, so
    the model generalises to pages without semantic markup. Empty input still produces a usable
    model, and training is deterministic for the same pages.
    """
    html = (
        sample_texts(pages, "html", sample_limit)
        .toArrow()
        .sort_by("hash")["text"]
        .to_pylist()
    )
    sampled_pages = [extract_leaf_blocks(page) for page in html]
    generator = SyntheticPageGenerator(
        [
            b.text
            for page in sampled_pages
            for b, label in zip(page, markup_labels(page))
            if label == 1
        ]
    )
    train_pages = [
        *filter(None, sampled_pages),
        *(extract_leaf_blocks(generator.page()) for _ in range(num_layouts)),
    ]
    labeller = BiLstm(_NUM_FEATURES)
    labeller.train(_length_bucketed_batches(train_pages), steps)
    return labeller


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, threshold: float = 0.5
) -> DataFrame:
    """Add a `text` column with the `html` blocks whose main text probability is >= `threshold`.

    Blocks are kept intact and joined with newlines in page order; `n_chars` is the length in code
    points. A line break element ends a block. Null, empty or textless HTML yields an empty string,
    and malformed markup is parsed on a best-effort basis. Pages are processed independently, with
    no truncation or shuffle. Duplicate rows get the same result, empty input returns no rows, and
    existing columns with the output names are overwritten.
    """
    shared_labeller = share(pages.sparkSession, labeller)

    def extract_batch(html: Sequence[str]) -> pa.Array:
        parsed_pages = [extract_leaf_blocks(page) for page in html]
        keep_flags = iter(
            (label_blocks(parsed_pages, shared_labeller.value) >= threshold).tolist()
        )
        return pa.array(
            [
                "\n".join(b.text for b in page if next(keep_flags))
                for page in parsed_pages
            ]
        )

    extracted_df = pages.withColumn(
        "text", make_text_udf(extract_batch, "STRING", _SLICE_BYTES)("html")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def label_blocks(pages: Sequence[Page], labeller: BiLstm) -> np.ndarray:
    """Return the main text probability of every block in `pages`, in order."""
    embeddings = [labeller.embed(features) for features in _iter_block_features(pages)]
    offsets = lengths_to_offsets([len(page) for page in pages])
    return (
        labeller.predict(offsets, np.vstack(embeddings)) if embeddings else np.zeros(0)
    )


def _length_bucketed_batches(pages: Sequence[Page]) -> Iterator[Batch]:
    """Yield training batches indefinitely, bucketing pages by length to reduce time steps."""
    rng = np.random.default_rng(0)
    features = np.vstack(list(_iter_block_features(pages)))
    labels = np.concatenate([markup_labels(page) for page in pages])
    remaining_blocks = [
        n for page in pages for n in range(len(page), 0, -_TRAINING_BLOCKS)
    ]
    lengths = np.minimum(remaining_blocks, _TRAINING_BLOCKS)
    starts = lengths_to_offsets(lengths)
    while True:
        by_length = np.argsort(lengths * rng.uniform(1, 2, len(lengths)))
        buckets = np.array_split(by_length, math.ceil(len(lengths) / _PAGES_PER_BATCH))
        for bucket_index in rng.permutation(len(buckets)):
            bucket = buckets[bucket_index]
            rows = concat_ranges(starts[bucket], lengths[bucket])
            mask_draws = np.repeat(rng.random(len(bucket)), lengths[bucket])
            inputs = features[rows]
            for role in ROLE_WORDS:
                mask_prob = _UNMARKED_SHARE + _ONLY_CONTENT_SHARE * (role != "content")
                inputs[mask_draws < mask_prob, _SLOT_BY_FEATURE["role", role]] = 0
            yield Batch(lengths_to_offsets(lengths[bucket]), inputs, labels[rows])


def _iter_block_features(pages: Sequence[Page]) -> Iterator[np.ndarray]:
    """Yield the feature vectors of all blocks in chunks of at most `_BLOCKS_PER_BATCH` rows."""
    blocks = [block for page in pages for block in page]
    structural = np.array(
        [row for page in pages for row in _structural_features(page)], dtype=np.float32
    )
    for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
        chunk = slice(start, start + _BLOCKS_PER_BATCH)
        yield np.hstack(
            [
                _path_vectors(blocks[chunk]),
                _word_vectors(blocks[chunk]),
                structural[chunk],
            ]
        )


def _path_vectors(blocks: Sequence[Block]) -> np.ndarray:
    id_by_path: dict[tuple, int] = {}
    path_ids = [
        id_by_path.setdefault(
            (b.element.tag, b.element.tags, b.element.roles), len(id_by_path)
        )
        for b in blocks
    ]
    vectors = np.zeros((len(id_by_path), len(_PATH_SLOTS)), dtype=np.float32)
    for vector, (leaf, tags, roles) in zip(vectors, id_by_path):
        features = [
            ("leaf", leaf),
            *(("above", t) for t in tags),
            *(("role", r) for r in roles),
        ]
        vector[
            [
                _SLOT_BY_FEATURE[feature]
                for feature in features
                if feature in _SLOT_BY_FEATURE
            ]
        ] = 1
    return vectors[path_ids]


def _word_vectors(blocks: Sequence[Block]) -> np.ndarray:
    offsets, hashes = hash_words([block.text for block in blocks])
    slots = offsets_to_segment_ids(offsets) * _WORD_SLOTS + (
        hashes % _WORD_SLOTS
    ).astype(np.int64)
    counts = np.bincount(slots, minlength=len(blocks) * _WORD_SLOTS).reshape(
        len(blocks), -1
    )
    return (counts / (np.diff(offsets)[:, None] + 2)).astype(np.float32)


def _structural_features(page: Page) -> Iterator[tuple[float, ...]]:
    """Yield length, link density, punctuation, depth and container features for each block."""
    container_chars = Counter()
    for block in page:
        container_chars[block.element.container] += len(block.text) - block.linked
    total_chars = sum(container_chars.values()) + 1
    max_chars = max(container_chars.values(), default=0)
    h1_containers = {
        block.element.container for block in page if block.element.tag == "h1"
    }
    for previous, block in zip([*page[:1], *page], page):
        element = block.element
        yield (
            1.0,
            math.log(len(block.text)) / 2 - 2,
            block.linked / len(block.text),
            block.text[-1] in ".!?",
            "©" in block.text or "|" in block.text,
            min(element.depth, 10) / 5,
            max(-2, min(2, element.depth - previous.element.depth)) / 2,
            element.container == previous.element.container,
            container_chars[element.container] / total_chars,
            container_chars[element.container] == max_chars,
            container_chars[element.container] == len(block.text) - block.linked,
            element.container in h1_containers,
        )
