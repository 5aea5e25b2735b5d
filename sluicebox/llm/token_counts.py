"""Token counts that are updated incrementally after edits, without re-encoding entire documents.

A byte-level BPE tokenizer first splits text into pre-tokens and never merges across them. Each document has a
segment tree whose leaves are short runs of whole pre-tokens, and whose nodes store the character and token counts
of their subtrees. An edit locates the affected leaves, re-splits the new text from just before the edit until a
pre-token ends on an existing leaf boundary, and updates the sums in those leaves' ancestors.

The trees are ordinary columns, so they can be stored with the corpus and edited any number of times.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import add

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    when,
)
from tokenizers import Tokenizer

from sluicebox.llm.frames import Annotator, annotate, sanitized_text, unique_column_name
from sluicebox.llm.tokenizer import (
    read_tokenizer_definition,
    to_byte_level,
    get_tokenizer_path,
)

# Byte-level BPE pre-tokenization pattern. It has no lookbehind and reads at most two characters past a pre-token.
_PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LOOKAHEAD = 2

_DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_LEAF_PRE_TOKENS = 16
_MAX_CACHE_ENTRIES = 650_000
_MAX_CACHED_LENGTH = 100
_TOKEN_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"

TokenCounter = Callable[[str], int]


def with_token_trees(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` column that ``apply_edits`` maintains.

    The tokenizer must be a byte-level BPE without a normalizer. Special tokens are treated as plain text. Each
    row is counted independently and in full, regardless of its id; null or empty text has 0 tokens.
    """
    definition = read_tokenizer_definition(
        tokenizer_path or get_tokenizer_path(_DEFAULT_TOKENIZER)
    )

    def create_annotator() -> Annotator:
        count_tokens = _TokenCountCache(definition).__getitem__

        def build_trees(texts: pa.Array) -> tuple[list, list]:
            trees = [TokenTree.of(text, count_tokens) for text in texts.to_pylist()]
            return [tree.total for tree in trees], [
                (tree.chars, tree.tokens) for tree in trees
            ]

        return build_trees

    return annotate(
        docs, create_annotator, f"n_tokens bigint, token_tree {_TOKEN_TREE_TYPE}"
    )


def with_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array per document from a table of ``doc_id``, ``start``, ``end`` and ``replacement``."""
    edit = struct("start", "end", "replacement")
    return docs.drop("edits").join(
        edits.groupBy("doc_id").agg(collect_set(edit).alias("edits")), "doc_id", "left"
    )


def apply_edits(
    trees: DataFrame, edits: Column | str = "edits", tokenizer_path: str | None = None
) -> DataFrame:
    """Apply edits to ``text``, update ``n_tokens`` and ``token_tree``, and add a ``reencoded_chars`` count.

    ``edits`` is an array of (``start``, ``end``, ``replacement``) structs with offsets into the unedited text. Edits
    are deduplicated and sorted by those three fields, and each range is clipped to exclude anything already
    replaced by an earlier edit or outside the text. A null replacement deletes the range, and an edit with a null
    offset is ignored. Rows without edits are unchanged, including those with null text, and neither their text nor
    their tree is sent to Python.
    """
    definition = read_tokenizer_definition(
        tokenizer_path or get_tokenizer_path(_DEFAULT_TOKENIZER)
    )

    def create_annotator() -> Annotator:
        count_tokens = _TokenCountCache(definition).__getitem__

        def edit_row(
            text: str, stored_tree: dict | None, row_edits: list | None
        ) -> tuple | None:
            if stored_tree is None:
                return None
            tree = TokenTree(**stored_tree)
            reencoded_chars = 0
            for start, end, replacement in reversed(
                list(_normalize_edits(row_edits, len(text)))
            ):
                text = text[:start] + replacement + text[end:]
                reencoded_chars += tree.edit(
                    text, start, end, len(replacement), count_tokens
                )
            return text, tree.total, (tree.chars, tree.tokens), reencoded_chars

        return lambda *columns: [
            list(map(edit_row, *(column.to_pylist() for column in columns)))
        ]

    edits_col = unique_column_name(trees, "edits")
    result_col = unique_column_name(trees, "edited")
    has_edits = F.size(edits_col) > 0
    edited = annotate(
        trees.withColumn(edits_col, explode(array(edits))),
        create_annotator,
        f"{result_col} struct<text: string, n_tokens: bigint, token_tree: {_TOKEN_TREE_TYPE}, reencoded_chars: bigint>",
        [
            when(has_edits, sanitized_text()).otherwise(""),
            when(has_edits, col("token_tree")),
            col(edits_col),
        ],
    )
    defaults = {name: col(name) for name in ("text", "n_tokens", "token_tree")} | {
        "reencoded_chars": lit(0)
    }
    updated_columns = {
        name: coalesce(col(result_col)[name], value) for name, value in defaults.items()
    }
    return edited.withColumns(updated_columns).drop(edits_col, result_col)


class TokenTree:
    """Segment tree of character and token counts, stored as two arrays in heap order.

    Node 1 is the root, and the second half of each array holds the leaves, some of which may be empty.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, count_tokens: TokenCounter) -> "TokenTree":
        """Build a tree from the full text."""
        # Releasing the GIL for each match would increase the run time by 50%.
        pre_tokens = _PRE_TOKEN.findall(text, concurrent=False)
        return cls(
            *map(
                _build_sum_tree,
                _build_leaves(pre_tokens, _LEAF_PRE_TOKENS, count_tokens),
            )
        )

    @property
    def total(self) -> int:
        """Total number of tokens in the text."""
        return self.tokens[1]

    def edit(
        self,
        new_text: str,
        start: int,
        end: int,
        n_inserted: int,
        count_tokens: TokenCounter,
    ) -> int:
        """Update the tree after the range ``[start, end)`` was replaced with ``n_inserted`` characters.

        Returns the number of characters re-encoded.
        """
        shift = n_inserted - (end - start)
        first_leaf, region_start = self._locate(max(start - _LOOKAHEAD, 0))
        end_leaf, pre_tokens = len(self.chars), []
        for match in _PRE_TOKEN.finditer(new_text, region_start):
            pre_tokens.append(match[0])
            if start + n_inserted <= match.end() < len(new_text):
                leaf, leaf_start = self._locate(match.end() - shift)
                if leaf_start == match.end() - shift:
                    end_leaf = leaf
                    break
        self._replace(range(first_leaf, end_leaf), pre_tokens, count_tokens)
        return sum(map(len, pre_tokens))

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _replace(
        self, leaves: range, pre_tokens: list[str], count_tokens: TokenCounter
    ) -> None:
        """Distribute ``pre_tokens`` across ``leaves``. If they would overflow, add leaves and rebuild the tree."""
        if len(pre_tokens) > 2 * _LEAF_PRE_TOKENS * len(leaves):
            self.chars, self.tokens = (
                _build_sum_tree(
                    [
                        size
                        for size in [
                            *old[len(old) // 2 : leaves.start],
                            *new,
                            *old[leaves.stop :],
                        ]
                        if size
                    ]
                )
                for old, new in zip(
                    (self.chars, self.tokens),
                    _build_leaves(pre_tokens, _LEAF_PRE_TOKENS, count_tokens),
                )
            )
            return
        per_leaf = max(_LEAF_PRE_TOKENS, -(-len(pre_tokens) // len(leaves)))
        for sums, sizes in zip(
            (self.chars, self.tokens), _build_leaves(pre_tokens, per_leaf, count_tokens)
        ):
            for node, size in zip(leaves, sizes + [0] * len(leaves)):
                delta = size - sums[node]
                while node and delta:
                    sums[node] += delta
                    node //= 2


class _TokenCountCache(dict):
    """Cache of token counts by pre-token. Cleared when full to bound memory usage."""

    def __init__(self, definition: str):
        super().__init__()
        tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        if (
            tokenizer.normalizer
            or not getattr(pre_tokenizer, "use_regex", False)
            or pre_tokenizer.add_prefix_space
        ):
            raise ValueError(
                "token trees need a byte-level BPE tokenizer without a normalizer or a prefix space"
            )
        self._tokenize = tokenizer.model.tokenize

    def __missing__(self, pre_token: str) -> int:
        count = len(self._tokenize(to_byte_level(pre_token.encode())))
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = count
        return count


def _build_leaves(
    pre_tokens: list[str], per_leaf: int, count_tokens: TokenCounter
) -> tuple[list[int], list[int]]:
    """Return the character and token counts for each chunk of ``per_leaf`` pre-tokens."""
    chunks = [
        pre_tokens[start : start + per_leaf]
        for start in range(0, len(pre_tokens), per_leaf)
    ]
    return [len("".join(chunk)) for chunk in chunks], [
        sum(map(count_tokens, chunk)) for chunk in chunks
    ]


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = level = [*leaves, *[0] * (width - len(leaves))]
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        sums = level + sums
    return [0, *sums]


def _normalize_edits(
    edits: Iterable[dict | None], text_length: int
) -> Iterator[tuple[int, int, str]]:
    """Yield distinct edits sorted by position, clipped to the text bounds and trimmed to remove overlaps."""
    valid_edits = (
        edit
        for edit in edits
        if edit and edit["start"] is not None and edit["end"] is not None
    )
    cursor = 0
    for start, end, replacement in sorted(
        {
            (edit["start"], edit["end"], edit["replacement"] or "")
            for edit in valid_edits
        }
    ):
        start = min(max(start, cursor), text_length)
        cursor = min(max(end, start), text_length)
        yield start, cursor, replacement
