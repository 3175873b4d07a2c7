"""Parse HTML pages into trees of block elements, and align pairs of trees."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np

# Block-level tags: layout containers, prose elements, and tags that only cause a line break.
CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol"
    " section table td th tr ul".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
BREAK_TAGS = frozenset(("body", "br", "hr"))

# Elements whose content is not readable page text.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Inline elements, and the role, id or class names that mark one as hidden, a button or an ad.
INLINE_TAGS = frozenset(
    "a abbr b cite code em font i ins label mark q s small span strong sub sup time u".split()
)
IGNORED_NAMES = frozenset(
    "ad ads advert advertisement btn button hidden sponsored".split()
)

# Modifier classes like "has-sidebar" or "tag-cookies" describe an element's contents or topic, not its role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:(?<![^\s_-])(?:has|no|with|without)|(?<!\S)(?:category|tag))[-_]\S*"
)

# The innermost open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
TEXT, HEADLINE, SUBHEAD, HEADING_GROUP = "#text", "h1", "h2", "hgroup"

# As in browsers, deeper elements are flattened into their ancestor. Their text is preserved.
MAX_DEPTH = 100


@dataclass(eq=False)
class Node:
    """An element labelled with its tag and role, id and class names, or a text node of consecutive `blocks`.

    Consecutive plain paragraphs share one text node, so an article's shape does not depend on its length.
    """

    label: str
    children: list["Node"] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    link_chars: int = 0


def parse_html(html: str) -> Node:
    """Parse a page into a tree, tolerating malformed markup. Elements without text are omitted."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, whereas HTMLParser rejects unknown ones.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    return builder.finish()


def match_children(left: Node, right: Node) -> tuple[int, list[tuple[int, int, list]]]:
    """Find the largest node matching that preserves labels, parents and order (simple tree matching).

    Returns the number of matches and a (left index, right index, nested pairs) tuple per pair of children.
    See Yang, "Identifying syntactic differences between two programs" (1991).
    """
    return match_shapes(get_child_shapes(left), get_child_shapes(right))


def get_child_shapes(node: Node) -> tuple:
    """Return the structure of a node's children, without text, as nested (label, child shapes) tuples."""
    return tuple((child.label, get_child_shapes(child)) for child in node.children)


def match_shapes(left: tuple, right: tuple) -> tuple[int, list[tuple[int, int, list]]]:
    """Match shapes as in `match_children`, with a single-pass fast path when `right` embeds fully in `left`."""

    # Table rows and list items repeat a few shapes, so memoize to match each pair of shapes only once.
    @cache
    def try_embed(left_shapes: tuple, right_shapes: tuple) -> tuple[int, list] | None:
        remaining = enumerate(left_shapes)
        n_matched = 0
        pairs = []
        for right_idx, (right_label, right_children) in enumerate(right_shapes):
            for left_idx, (left_label, left_children) in remaining:
                if left_label == right_label and (
                    child_match := try_embed(left_children, right_children)
                ):
                    n_matched += child_match[0] + 1
                    pairs.append((left_idx, right_idx, child_match[1]))
                    break
            else:
                return None
        return n_matched, pairs

    @cache
    def match(left_shapes: tuple, right_shapes: tuple) -> tuple[int, list]:
        if full_match := try_embed(left_shapes, right_shapes):
            return full_match
        shape_ids = {}
        right_ids = np.array(
            [shape_ids.setdefault(shape, len(shape_ids)) for shape in right_shapes]
        )
        weights = {
            (label, children): np.array(
                [
                    (
                        match(children, right_children)[0] + 1
                        if label == right_label
                        else 0
                    )
                    for right_label, right_children in shape_ids
                ]
            )
            for label, children in set(left_shapes)
        }
        n_matched, index_pairs = _max_weight_alignment(
            (weights[shape][right_ids] for shape in left_shapes), len(right_shapes)
        )
        return n_matched, [
            (i, j, match(left_shapes[i][1], right_shapes[j][1])[1])
            for i, j in index_pairs
        ]

    return match(left, right)


def merge_shapes(left: tuple, right: tuple) -> tuple:
    """Merge both inputs into a common supertree. Nodes found only in `right` are inserted after their left sibling."""

    def merge(left_shapes: tuple, right_shapes: tuple, pairs: list) -> tuple:
        merged, left_start, right_start = [], 0, 0
        for left_idx, right_idx, child_pairs in pairs:
            label, children = left_shapes[left_idx]
            merged += (
                right_shapes[right_start:right_idx] + left_shapes[left_start:left_idx]
            )
            merged.append(
                (label, merge(children, right_shapes[right_idx][1], child_pairs))
            )
            left_start = left_idx + 1
            right_start = right_idx + 1
        return (*merged, *right_shapes[right_start:], *left_shapes[left_start:])

    return merge(left, right, match_shapes(left, right)[1])


def _max_weight_alignment(
    weights: Iterable[np.ndarray], n_columns: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the total weight and cells of the best order-preserving alignment, preferring earlier cells on ties."""
    scores = np.zeros(n_columns + 1, np.int64)
    backpointers = []
    for row in weights:
        prev_scores, scores = scores, scores.copy()
        np.maximum.accumulate(
            np.maximum(prev_scores[1:], prev_scores[:-1] + row), out=scores[1:]
        )
        # Backtracking needs only two bits per cell.
        backpointers.append(
            np.packbits(
                [scores[1:] > prev_scores[1:], scores[1:] > scores[:-1]], axis=1
            )
        )
    col_idx, cells = n_columns - 1, []
    for row_idx in reversed(range(len(backpointers))):
        needs_row, needs_column = np.unpackbits(backpointers[row_idx], axis=1)
        if col_idx >= 0 and needs_row[col_idx]:
            while not needs_column[col_idx]:
                col_idx -= 1
            cells.append((row_idx, col_idx))
            col_idx -= 1
    return int(scores[-1]), cells[::-1]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self._nodes = [Node("body")]
        self._open: list[tuple[str, bool]] = (
            []
        )  # stack of open block elements as (tag, has_node)
        self._open_tags: Counter[str] = Counter()
        self._unseen: tuple[str, int] | None = (
            None  # tag of the open ignored element, and the stack depth where it began
        )
        self._nested = (
            0  # number of open elements with the same tag inside the ignored element
        )
        self._in_link = False
        self._pieces: list[str] = []
        self._link_chars = 0

    def finish(self) -> Node:
        self._close_to(0)
        return self._nodes[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self._end_block()
            while self._open and (
                self._open[-1][0] == "p"
                or self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_to(len(self._open) - 1)
            label = _build_label(tag, dict(attrs)) if attrs else tag
            parent = self._nodes[-1]
            is_title = tag == HEADLINE or (tag == SUBHEAD and not parent.children)
            # Relabel a header that contains an article title so it is not mistaken for the site header.
            if (
                tag == SUBHEAD
                and self._open_tags["article"]
                and self._open[-1] == ("header", True)
            ):
                parent.label = parent.label.replace("header", HEADING_GROUP)
            has_node = (tag in CONTAINER_TAGS or is_title or label != tag) and len(
                self._nodes
            ) < MAX_DEPTH
            if has_node:
                self._nodes.append(Node(label))
            self._open.append((tag, has_node))
            self._open_tags[tag] += 1
        elif tag in BREAK_TAGS:
            self._end_block()
        elif self._unseen:
            self._nested += self._unseen[0] == tag
        elif _is_ignored(tag, attrs):
            self._unseen, self._nested = (tag, len(self._open)), 0
        elif tag == "a":
            self._in_link = "href" in dict(attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close_to(
                next(
                    depth
                    for depth in reversed(range(len(self._open)))
                    if self._open[depth][0] == tag
                )
            )
        elif tag in PROSE_TAGS or tag in BREAK_TAGS:
            self._end_block()
        elif self._unseen and self._unseen[0] == tag:
            self._nested -= 1
            if self._nested < 0:
                self._unseen = None
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._link_chars += self._in_link * len(data.strip())

    def _close_to(self, depth: int) -> None:
        self._end_block()
        self._in_link = False
        if self._unseen and self._unseen[1] > depth:
            self._unseen = None
        while len(self._open) > depth:
            tag, has_node = self._open.pop()
            self._open_tags[tag] -= 1
            if has_node and (node := self._nodes.pop()).children:
                self._nodes[-1].children.append(node)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if block := " ".join("".join(self._pieces).split()):
            siblings = self._nodes[-1].children
            if not siblings or siblings[-1].label != TEXT:
                siblings.append(Node(TEXT))
            siblings[-1].blocks.append(block)
            siblings[-1].link_chars += self._link_chars
        self._pieces, self._link_chars = [], 0


def _is_ignored(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    is_custom = "-" in tag
    if (tag in INLINE_TAGS or is_custom) and any(name != "href" for name, _ in attrs):
        return not IGNORED_NAMES.isdisjoint(_build_label(tag, dict(attrs)).split())
    return tag in IGNORED_TAGS


def _build_label(tag: str, attrs: dict[str, str | None]) -> str:
    """Build a label from the tag and the words in its role, id and classes. Digits are dropped as they vary by page."""
    names = MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(name) or "" for name in ("role", "id", "class"))
    )
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    ):
        names += " hidden"
    return " ".join(
        [tag, *(word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names))]
    )
