"""Extract the main text of web pages using wrapper induction.

All pages of a host are aligned into one tree, the *wrapper*. Text that is constant across pages is
treated as template text. The article is the subtree that contains the headline and the variable text.
Each page is then aligned with its host's wrapper, and content is read from that subtree's variable slots.
Menus and ads often vary too, so elements whose tag, role, id or class marks them as boilerplate are excluded.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, reduce
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    md5,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from fundloom.llm.columns import columns_except, url_host
from fundloom.llm.dom import (
    HEADING_GROUP,
    HEADLINE,
    PROSE_TAGS,
    SUBHEAD,
    TEXT,
    Node,
    match_shapes,
    merge_shapes,
    parse_html,
    get_child_shapes,
)
from fundloom.llm.staging import materialize
from fundloom.operators.joins import skew_safe_join
from fundloom.sources.scratch import ScratchDir

# Tags, roles and class name tokens that identify boilerplate elements.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog disqus footer form gdpr hidden masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor"
    " sponsored subscribe toolbar".split()
)

# A form that contains one of these tags wraps the whole page.
PAGE_PARTS = ("article", "main", "nav")

# A block is constant if it appears on this fraction of a host's pages. If mixed with variable text, it also needs three pages.
CONSTANT_BLOCK_SHARE = 0.8

# The article search descends into an element that contains this fraction of the variable text.
# The lower threshold applies if the element also contains the headline.
ARTICLE_SHARE = 0.7
HEADED_ARTICLE_SHARE = 0.25
ARTICLE_TAGS = ("article", "main")
NON_ARTICLE_TAGS = PROSE_TAGS | {TEXT, "header", HEADING_GROUP}

# A heading or article tag must appear on this fraction of pages to guide the search, so outlier pages are ignored.
GUIDING_SHARE = 0.25

# Names on less than this fraction of pages, such as heading anchors, are page-specific and not part of the template.
# Their elements share slots by tag; otherwise the wrapper would grow with every page.
TEMPLATE_NAME_SHARE = 0.01

# Approximate pages per group in each partial merge before the final one, so no single task processes all of a large host.
MERGE_STEPS = (256, 65536)

OUTLINE_TYPE = pa.struct(
    {
        "reading": pa.binary(),
        "shapes": pa.string(),
        "labels": pa.list_(pa.string()),
        "blocks": pa.list_(pa.list_(pa.int64())),
        "link_chars": pa.list_(pa.int64()),
    }
)
ALIGNMENT_TYPE = pa.struct(
    {name: pa.list_(pa.int32()) for name in ("slots", "slot", "leader", "parent")}
)


@dataclass(eq=False)
class Wrapper(Node):
    """A node (slot) in a wrapper tree, with the hashes of its constant blocks and a flag marking the article root."""

    constants: frozenset[int] = frozenset()
    is_article: bool = False

    @cached_property
    def shapes(self) -> tuple:
        return get_child_shapes(self)

    @cached_property
    def labels(self) -> set[str]:
        return {slot.label for slot in _walk(self)}

    def align(self, shapes: Collection) -> list:
        """Align this wrapper's slots with a page's nodes and return the matched pairs."""
        return match_shapes(self.shapes, _generalize_shapes(shapes, self.labels))[1]


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Learn a JSON-serialized `wrapper` for each `host` in `pages` (`url`, `html`) from all its distinct pages."""
    with ScratchDir(pages.sparkSession) as scratch:
        outlines = materialize(_build_page_outlines(pages), scratch)
        layouts = outlines.groupBy("host", "layout", "shapes").agg(
            count("*").alias("pages")
        )
        skeletons = materialize(
            _build_skeletons(layouts, materialize(_summarize_hosts(outlines), scratch)),
            scratch,
        )
        alignments = materialize(_align_layouts(layouts, skeletons), scratch)

        facts = [
            skeletons.select("host", "skeleton"),
            alignments.select("host", "pages", explode("slots").alias("slot"))
            .groupBy("host", "slot")
            .agg(F.sum("pages").alias("pages")),
            *_count_slot_text(outlines, alignments, scratch),
        ]
        by_host = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), facts
        ).groupBy("host")
        return materialize(
            by_host.applyInArrow(_finalize_wrapper, "host string, wrapper string")
        )


def extract_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Replace `html` with each page's main `text`, using the given `wrappers` or inducing them from `pages`.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    document order. Pages with no host, or that do not match their host's wrapper, fall back to
    single-page extraction.

    Null or empty HTML yields empty text, and long pages are not truncated. Duplicate pages get the same
    text and count once per host. Other columns are preserved, but an existing `text` is overwritten.
    Empty input returns an empty DataFrame.
    """

    @arrow_udf("string")
    def main_text_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        load_wrapper = lru_cache(maxsize=256)(
            lambda serialized: serialized
            and _deserialize_wrapper(json.loads(serialized))
        )
        for html_batch, wrapper_batch in batches:
            pairs = zip(html_batch, wrapper_batch, strict=True)
            yield pa.array(
                [
                    _extract_page_text(
                        html.as_py() or "", load_wrapper(wrapper.as_py())
                    )
                    for html, wrapper in pairs
                ],
                pa.string(),
            )

    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    row = struct(*columns_except(pages, "html", "text")).alias("row")
    pages_with_wrappers = skew_safe_join(
        pages.select(row, url_host(col("url")).alias("host"), "html"), wrappers, "host"
    )
    return pages_with_wrappers.select(
        "row.*", main_text_udf(make_valid_utf8("html"), "wrapper").alias("text")
    )


def _build_page_outlines(pages: DataFrame) -> DataFrame:
    """Summarize each distinct `page` as its `shapes` and `labels`, plus hashed `blocks` and `link_chars` per text node."""

    @arrow_udf(from_arrow_type(OUTLINE_TYPE))
    def outline_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_build_outline(parse_html(html.as_py())) for html in html_batch],
            OUTLINE_TYPE,
        )

    pages_with_host = pages.select(
        url_host(col("url")).alias("host"), make_valid_utf8("html").alias("html")
    )
    valid_pages = pages_with_host.where((col("host") != "") & (col("html") != ""))
    outlines = valid_pages.select(
        "host", xxhash64("html").alias("page"), outline_udf("html").alias("outline")
    )
    # Deduplicate by content hash so an article served at two URLs is not mistaken for template text.
    deduplicated = outlines.groupBy(
        "host", col("outline.reading").alias("reading")
    ).agg(F.min("page").alias("page"), min_by("outline", "page").alias("first"))
    return (
        deduplicated.select("host", "page", "first.*")
        .withColumn("layout", md5("shapes"))
        .drop("reading")
    )


def _build_outline(page: Node) -> dict:
    text_nodes = [node for node in _walk(page) if node.label == TEXT]
    return {
        "reading": blake2b(
            "\n".join(_iter_content_blocks(page)).encode(), digest_size=16
        ).digest(),
        "shapes": json.dumps(get_child_shapes(page)),
        "labels": sorted({node.label for node in _walk(page)}),
        "blocks": [
            [_hash_block(block) for block in node.blocks] for node in text_nodes
        ],
        "link_chars": [node.link_chars for node in text_nodes],
    }


def _summarize_hosts(outlines: DataFrame) -> DataFrame:
    """Return each host's page count (`n_pages`) and template `labels`."""
    page_counts = outlines.groupBy("host").agg(count("*").alias("n_pages"))
    label_counts = (
        outlines.select("host", explode("labels").alias("label"))
        .groupBy("host", "label")
        .count()
    )
    frequent_labels = skew_safe_join(label_counts, page_counts, "host").where(
        col("count") >= TEMPLATE_NAME_SHARE * col("n_pages")
    )
    return frequent_labels.groupBy("host", "n_pages").agg(
        collect_list("label").alias("labels")
    )


def _build_skeletons(layouts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return each host's `n_pages` and `skeleton`, a common supertree of all its page shapes."""

    def merge_group(group: pa.Table) -> pa.Table:
        labels = set(group["labels"][0].as_py())
        # Start with the largest shape: most smaller ones embed in it, so they merge quickly.
        sorted_shapes = sorted(
            group["shapes"].to_pylist(), key=lambda shapes: (-len(shapes), shapes)
        )
        merged = reduce(
            merge_shapes,
            (
                _generalize_shapes(json.loads(shapes), labels)
                for shapes in sorted_shapes
            ),
        )
        return group.select(["host", "n_pages", "labels"])[:1].append_column(
            "shapes", [[json.dumps(merged)]]
        )

    schema = "host string, n_pages long, labels array<string>, shapes string"
    partials = skew_safe_join(layouts.select("host", "shapes"), hosts, "host")
    for group_size in MERGE_STEPS:
        salt = pmod(xxhash64("shapes"), ceil(col("n_pages") / group_size))
        partials = (
            partials.withColumn("group", salt)
            .groupBy("host", "group")
            .applyInArrow(merge_group, schema)
        )
    skeletons = partials.groupBy("host").applyInArrow(merge_group, schema)
    return skeletons.select("host", "n_pages", col("shapes").alias("skeleton"))


def _align_layouts(layouts: DataFrame, skeletons: DataFrame) -> DataFrame:
    """Return the ids of the `slots` each layout matches, plus `slot`, `leader` (canonical slot) and `parent` per text node.

    Headline text gets a null parent, because two pages can share a headline that is not part of the template.
    """

    @arrow_udf(from_arrow_type(ALIGNMENT_TYPE))
    def alignment_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @lru_cache(maxsize=256)
        def load_skeleton(skeleton: str) -> tuple[Wrapper, dict, dict]:
            root = _build_wrapper("body", json.loads(skeleton))
            return (
                root,
                {slot: slot_id for slot_id, slot in enumerate(_walk(root))},
                _find_canonical_slots(root),
            )

        def align_layout(shapes: pa.Scalar, skeleton: pa.Scalar) -> dict:
            root, slot_ids, canonical_slots = load_skeleton(skeleton.as_py())
            aligned_slots = list(
                _iter_aligned_slots(root, root.align(json.loads(shapes.as_py())))
            )
            text_slots = [
                (parent, slot) for parent, slot in aligned_slots if slot.label == TEXT
            ]
            return {
                "slots": [
                    slot_ids[root],
                    *(slot_ids[slot] for _, slot in aligned_slots),
                ],
                "slot": [slot_ids[slot] for _, slot in text_slots],
                "leader": [slot_ids[canonical_slots[slot]] for _, slot in text_slots],
                "parent": [
                    None if _tag(parent) == HEADLINE else slot_ids[parent]
                    for parent, _ in text_slots
                ],
            }

        for batch in batches:
            yield pa.array(list(map(align_layout, *batch)), ALIGNMENT_TYPE)

    aligned = skew_safe_join(layouts, skeletons, "host").withColumn(
        "places", alignment_udf("shapes", "skeleton")
    )
    return aligned.select("host", "layout", "pages", "n_pages", "places.*")


def _count_slot_text(
    outlines: DataFrame, alignments: DataFrame, scratch: ScratchDir
) -> list[DataFrame]:
    """Aggregate each slot's variable text length (`chars`) and constant blocks (`constants`) over all of a host's pages."""
    page_blocks = outlines.select(
        "host", explode(array_distinct(flatten("blocks"))).alias("block")
    )
    repeated_blocks = materialize(
        page_blocks.groupBy("host", "block").count().where(col("count") > 1), scratch
    )
    text_nodes = skew_safe_join(outlines, alignments, ["host", "layout"]).select(
        "host",
        "page",
        "n_pages",
        inline(arrays_zip("blocks", "link_chars", "slot", "leader", "parent")),
    )
    blocks = text_nodes.withColumn("block", explode("blocks")).drop("blocks")
    page_count = count_distinct("page").alias("holders")
    constants = collect_list("block").alias("constants")

    variable_chars = (
        skew_safe_join(blocks, repeated_blocks, ["host", "block"], "anti")
        .groupBy("host", "page", "slot", "link_chars")
        .agg(F.sum(shiftright("block", 32)).alias("length"))
        .groupBy("host", "slot")
        .agg(F.sum(greatest(col("length") - col("link_chars"), lit(0))).alias("chars"))
    )
    min_pages = greatest(CONSTANT_BLOCK_SHARE * col("n_pages"), lit(3))
    frequent_constants = (
        skew_safe_join(blocks, repeated_blocks, ["host", "block"], "inner")
        .where(col("count") >= min_pages)
        .groupBy("host", "n_pages", "leader", "block")
        .agg(page_count)
        .where(col("holders") >= min_pages)
        .groupBy("host", col("leader").alias("slot"))
        .agg(constants)
    )
    # For hosts with only two pages, an element is constant if none of its text varies.
    two_page_constants = (
        blocks.where((col("n_pages") == 2) & col("parent").isNotNull())
        .groupBy("host", "leader", "parent", "block")
        .agg(page_count)
        .groupBy("host", "leader", "parent")
        .agg(constants, F.min("holders").alias("fewest"))
        .where(col("fewest") == 2)
        .select("host", col("leader").alias("slot"), "constants")
    )
    return [variable_chars, frequent_constants, two_page_constants]


def _finalize_wrapper(facts: pa.Table) -> pa.Table:
    """Build a host's wrapper from its skeleton row and its per-slot statistics rows."""
    root = _build_wrapper("body", json.loads(facts["skeleton"].drop_null()[0].as_py()))
    slots = list(_walk(root))
    page_counts = Counter()
    char_counts = Counter()
    for row in facts.filter(facts["slot"].is_valid()).to_pylist():
        slot = slots[row["slot"]]
        page_counts[slot] += row["pages"] or 0
        char_counts[slot] += row["chars"] or 0
        slot.constants = slot.constants.union(row["constants"] or ())
    _find_article(root, page_counts, char_counts).is_article = True
    return pa.table(
        {"host": facts["host"][:1], "wrapper": [json.dumps(_serialize_wrapper(root))]}
    )


def _extract_page_text(html: str, wrapper: Wrapper | None) -> str:
    page = parse_html(html)
    return (wrapper and _apply_wrapper(wrapper, page)) or _apply_wrapper(
        _induce_single_page_wrapper(page), page, wrapper
    )


def _apply_wrapper(
    wrapper: Wrapper, page: Node, host_wrapper: Wrapper | None = None
) -> str:
    """Extract the variable text in the wrapper's article, excluding blocks that are constant anywhere in `host_wrapper`."""

    def iter_article_blocks(
        slot: Wrapper, node: Node, pairs: list, in_article: bool
    ) -> Iterator[str]:
        if in_article and (_is_boilerplate(node) or _is_link_list(node)):
            return
        in_article = in_article or slot.is_article
        if in_article:
            yield from _drop_constant_blocks(node.blocks, slot.constants)
        aligned = {
            child_idx: (slot.children[slot_idx], child_pairs)
            for slot_idx, child_idx, child_pairs in pairs
        }
        for child_idx, child in enumerate(node.children):
            child_slot, child_pairs = aligned.get(child_idx) or (
                Wrapper(child.label),
                [],
            )
            yield from iter_article_blocks(child_slot, child, child_pairs, in_article)

    blocks = list(
        iter_article_blocks(wrapper, page, wrapper.align(get_child_shapes(page)), False)
    )
    return " ".join(
        _drop_constant_blocks(
            blocks,
            {
                block_hash
                for slot in _walk(host_wrapper)
                for block_hash in slot.constants
            },
        )
        if host_wrapper
        else blocks
    )


def _induce_single_page_wrapper(page: Node) -> Wrapper:
    """Build a wrapper from a single page, treating all of its text as variable."""
    root = _build_wrapper(page.label, get_child_shapes(page))
    slot_node_pairs = zip(_walk(root), _walk(page), strict=True)
    char_counts = {
        slot: max(sum(map(len, node.blocks)) - node.link_chars, 0)
        for slot, node in slot_node_pairs
    }
    _find_article(root, dict.fromkeys(char_counts, 1), char_counts).is_article = True
    return root


def _build_wrapper(label: str, shapes: Collection) -> Wrapper:
    return Wrapper(label, [_build_wrapper(*shape) for shape in shapes])


def _serialize_wrapper(slot: Wrapper) -> list:
    """Serialize a wrapper as nested [label, constants, is_article, children] lists."""
    return [
        slot.label,
        sorted(slot.constants),
        slot.is_article,
        [_serialize_wrapper(child) for child in slot.children],
    ]


def _deserialize_wrapper(serialized: list) -> Wrapper:
    def build_slot(
        label: str, constants: list[int], is_article: bool, children: list
    ) -> Wrapper:
        child_slots = [build_slot(*child) for child in children]
        return Wrapper(
            label, child_slots, constants=frozenset(constants), is_article=is_article
        )

    root = build_slot(*serialized)
    for slot, canonical_slot in _find_canonical_slots(root).items():
        slot.constants = canonical_slot.constants
    return root


def _find_canonical_slots(root: Node) -> dict[Node, Node]:
    """Map each slot to its first equivalent among same-shaped siblings and their corresponding descendants.

    Equivalent slots share constants, because a longer article shifts a trailing notice from one slot to the next.
    """
    canonical_slots, first_seen = {root: root}, {}

    def visit(slot: Node, shapes: tuple) -> None:
        for child, shape in zip(slot.children, shapes, strict=True):
            canonical_slots[child] = first_seen.setdefault(
                (canonical_slots[slot], shape), child
            )
            visit(child, shape[1])

    visit(root, get_child_shapes(root))
    return canonical_slots


def _generalize_shapes(shapes: Collection, labels: set[str]) -> tuple:
    """Replace each label not in `labels` with its tag, a `*` wildcard and any boilerplate names. Bare tags are kept."""

    def generalize_label(label: str) -> str:
        tag, *names = label.split()
        return " ".join(
            [
                tag,
                "*",
                *sorted(
                    {
                        name
                        for name in names
                        if name in BOILERPLATE_NAMES or name == "header"
                    }
                ),
            ]
        )

    return tuple(
        (
            label if label in labels or " " not in label else generalize_label(label),
            _generalize_shapes(children, labels),
        )
        for label, children in shapes
    )


def _iter_aligned_slots(
    slot: Wrapper, pairs: list
) -> Iterator[tuple[Wrapper, Wrapper]]:
    """Yield (parent, slot) for each aligned slot, in document order."""
    for slot_idx, _, child_pairs in pairs:
        yield slot, slot.children[slot_idx]
        yield from _iter_aligned_slots(slot.children[slot_idx], child_pairs)


def _find_article(
    root: Wrapper, page_counts: dict[Wrapper, int], char_counts: dict[Wrapper, int]
) -> Wrapper:
    """Find the article by descending while one child contains the headline or most of the page-specific text.

    If an element's variable text starts with a lower-level heading, that heading is kept as its title.
    """
    content_chars, has_headline = _measure_subtrees(root, page_counts, char_counts)
    article = root
    while _tag(article) != "article":
        candidates = [
            child
            for child in article.children
            if _tag(child) not in NON_ARTICLE_TAGS and content_chars[child]
        ]
        preferred = [
            slot
            for slot in candidates
            if _tag(slot) in ARTICLE_TAGS or has_headline[slot]
        ]
        is_frequent = (
            sum(page_counts[slot] for slot in preferred)
            >= GUIDING_SHARE * page_counts[article]
        )
        min_pages = GUIDING_SHARE * max(
            (page_counts[slot] for slot in preferred), default=0
        )
        preferred = [
            slot for slot in preferred if is_frequent and page_counts[slot] >= min_pages
        ]
        frequent_children = (
            child
            for child in article.children
            if page_counts[child] >= GUIDING_SHARE * page_counts[article]
        )
        first_content_tag = next(
            (_tag(child) for child in frequent_children if content_chars[child]), None
        )
        has_title = has_headline[article] or first_content_tag in (
            SUBHEAD,
            HEADING_GROUP,
        )
        if not candidates or (has_title and not preferred):
            break
        titled_articles = {
            slot
            for slot in preferred
            if _tag(slot) in ARTICLE_TAGS and has_headline[slot]
        }
        best = max(
            preferred or candidates,
            key=lambda slot: (slot in titled_articles, content_chars[slot]),
        )
        is_explicit_article = (
            preferred
            and _tag(best) in ARTICLE_TAGS
            and has_headline[best] == has_headline[article]
        )
        min_share = HEADED_ARTICLE_SHARE if preferred else ARTICLE_SHARE
        if (
            not is_explicit_article
            and content_chars[best] < min_share * content_chars[article]
        ):
            break
        article = best
    return article


def _measure_subtrees(
    root: Wrapper, page_counts: dict[Wrapper, int], char_counts: dict[Wrapper, int]
) -> tuple[dict[Wrapper, int], dict[Wrapper, bool]]:
    """Return each subtree's variable text length, excluding links and boilerplate, and whether it has a variable headline."""
    content_chars = {}
    headline_counts = {}
    has_headline = {}
    for slot in reversed(list(_walk(root))):
        content_chars[slot] = char_counts[slot] + sum(
            content_chars[child] for child in slot.children
        )
        headline_counts[slot] = sum(headline_counts[child] for child in slot.children)
        min_headlines = max(GUIDING_SHARE * page_counts[slot], 1)
        if _tag(slot) == HEADLINE:
            headline_counts[slot], content_chars[slot] = (
                page_counts[slot] if content_chars[slot] else 0
            ), 0
        # Sites wrap whole pages in forms or classes like "has-sidebar", so text with a headline is never boilerplate.
        elif _is_boilerplate(slot) and not (
            headline_counts[slot] >= min_headlines and content_chars[slot]
        ):
            headline_counts[slot], content_chars[slot] = 0, 0
        has_headline[slot] = headline_counts[slot] >= min_headlines
    return content_chars, has_headline


def _iter_content_blocks(node: Node) -> Iterator[str]:
    if not _is_boilerplate(node) or any(
        _tag(descendant) == HEADLINE for descendant in _walk(node)
    ):
        yield from node.blocks
        for child in node.children:
            yield from _iter_content_blocks(child)


def _is_boilerplate(node: Node) -> bool:
    names = node.label.split()
    if _tag(node) == "form" and any(
        _tag(descendant) in PAGE_PARTS for descendant in _walk(node)
    ):
        return False
    is_site_header = "header" in names and not any(
        _tag(descendant) == HEADLINE for descendant in _walk(node)
    )
    return is_site_header or not BOILERPLATE_NAMES.isdisjoint(names)


def _is_link_list(node: Node) -> bool:
    """Check whether a node is a list, or a text-only div or section, with a link density above 80%."""
    is_text_container = _tag(node) in ("div", "section") and all(
        child.label == TEXT for child in node.children
    )
    if not is_text_container and _tag(node) not in ("ul", "ol"):
        return False
    subtree = list(_walk(node))
    return 5 * sum(n.link_chars for n in subtree) > 4 * sum(
        len(block) for n in subtree for block in n.blocks
    )


def _drop_constant_blocks(
    blocks: list[str], constants: frozenset[int] | set[int]
) -> list[str]:
    return (
        [block for block in blocks if _hash_block(block) not in constants]
        if constants
        else blocks
    )


def _hash_block(block: str) -> int:
    """Pack a block's length into the upper 32 bits and its CRC32 checksum into the lower 32."""
    return len(block) << 32 | crc32(block.encode())


def _tag(node: Node) -> str:
    return node.label.partition(" ")[0]


def _walk(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from _walk(child)
