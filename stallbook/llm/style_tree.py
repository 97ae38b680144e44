"""Extract the main text of web pages using a per-site style tree (Yi, Liu and Li, 2003).

Pages on a site share a template but have different articles. Merging their DOMs separates boilerplate from content:

- A tree node is a path of tags and classes starting at the body. Its id is a hash of the site and path, so merging
  is a group-by and no task has to hold an entire site. An element's direct text is a child content node.
- A content node's importance is one minus the entropy of its blocks across the site's pages: 0 for text that appears
  on every page, 1 for text that is unique to one page.
- A presentation node inherits the importance of its descendant content, boosted by the entropy of its styles (the
  layouts of its children).

Sites with few pages provide little signal, and reader comments vary as much as articles do. Each page therefore
weights the tree's importance scores with markup heuristics, then prunes the low-scoring branches.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import (
    Batches,
    rows_to_batch,
    rechunk_batches,
    slice_by_size,
    tuples,
)
from stallbook.llm.dom import TEXT_BLOCK_TAGS, Block, Element, parse_page
from stallbook.llm.frames import map_batches, select_aliased, materialize
from stallbook.operators.joins import skew_join
from stallbook.storage.scratch import discard

# Tags and class, id or role keywords that identify boilerplate and article content.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer contentinfo copyright "
    "sidebar complementary widget related share social newsletter notice cookie cookies consent popup modal "
    "ad ads advert adverts advertisement banner promo sponsor sponsored comment comments".split()
)
_ARTICLE_TAGS = frozenset({"article", "main"})

# The weight of content outside a marked article, and the attenuation factor (gamma in the paper), which controls how
# quickly presentation gains weight as the number of styles grows.
_OUTSIDE_ARTICLE_WEIGHT = 0.4
_ATTENUATION = 0.9

_SUM_BATCH_NODES = 1 << 16

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)

_FEATURE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "feature": pa.int64(),
        "chars": pa.int64(),
        "times": pa.int64(),
    }
)
_STYLE_USAGE_TYPE = pa.struct(
    {"node": pa.int64(), "style": pa.int64(), "parent": pa.int64()}
)
_OUTLINE_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "site": pa.string(),
        "content": pa.int64(),
        "features": pa.list_(_FEATURE_TYPE),
        "uses": pa.list_(_STYLE_USAGE_TYPE),
    }
)
_SUBTREE_SUM_SCHEMA = pa.schema(
    {"node": pa.int64(), "chars": pa.int64(), "spread": pa.float64()}
)
_TEXT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(pages_df: DataFrame, *, threshold: float = 0.5) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text`` (one block per line), given its full ``html``.

    Null or empty HTML yields empty text. Only the markup heuristics apply when the URL is null or has no host, or
    when a site's pages are all near-duplicates. Pages are deduplicated by content when building the tree, but every
    input row is returned. Empty input yields empty output. Other columns are ignored.

    Args:
        threshold: Branches with importance below this value are pruned.
    """
    with_site_df = select_aliased(
        pages_df,
        page_id=F.col("page_id").cast("bigint"),
        url="url",
        html="html",
        site=_extract_host(),
    )
    keyed_df = with_site_df.withColumn("page", F.xxhash64("page_id", "url", "html"))
    outlines_df = _extract_outlines(keyed_df)
    tree_df = _merge_outlines(outlines_df)
    templates_df = _build_page_templates(outlines_df, tree_df, threshold)
    discard(outlines_df, tree_df)

    # Avoid a broadcast join: a site's template maps are similar and compress so well that file size is not a reliable
    # estimate of their size in memory.
    joined_df = keyed_df.join(templates_df.hint("shuffle_hash"), "page", "left")
    return map_batches(
        joined_df.select(*with_site_df.columns, "template"),
        partial(_prune_boilerplate, threshold=threshold),
        _TEXT_SCHEMA,
    )


def build_site_style_tree(pages_df: DataFrame) -> DataFrame:
    """Build each site's style tree, with one row per node that has text in its subtree.

    The output columns are ``site``, ``node``, ``is_content``, ``pages``, ``site_pages`` and ``importance``.
    """
    outlines_df = _extract_outlines(
        select_aliased(
            pages_df, page=F.xxhash64("url", "html"), site=_extract_host(), html="html"
        )
    )
    tree_df = _merge_outlines(outlines_df)
    discard(outlines_df)
    return tree_df


def _extract_outlines(pages_df: DataFrame) -> DataFrame:
    """Extract an outline, keyed by ``page``, from each row with a non-null ``site`` and ``html``."""
    return materialize(
        map_batches(
            pages_df.select("page", "site", "html").dropna(),
            _outline_batches,
            _OUTLINE_SCHEMA,
        )
    )


def _build_page_templates(
    outlines_df: DataFrame, tree_df: DataFrame, threshold: float
) -> DataFrame:
    """Build a ``template`` per ``page`` that maps its nodes to their importance, omitting nodes with importance 1.

    This bounds each lookup map by the size of the page rather than the site. Rows with the same key share one map
    covering the union of their nodes.
    """
    important_usage_count = F.sum(
        F.when(F.col("is_content") & (F.col("importance") >= threshold), F.col("pages"))
    )
    sites_df = tree_df.groupBy("site").agg(
        (2 * important_usage_count > F.max("site_pages")).alias("pages_differ")
    )
    sites_df = materialize(sites_df.where("pages_differ").select("site"))
    repeated_nodes_df = skew_join(
        tree_df.where("importance < 1"), sites_df, ["site"], "left_semi", by=["node"]
    )
    repeated_nodes_df = materialize(repeated_nodes_df.select("node", "importance"))

    page_nodes_df = outlines_df.select("page", F.explode("uses.node").alias("node"))
    template = F.map_from_entries(F.collect_set(F.struct("node", "importance"))).alias(
        "template"
    )
    templates_df = materialize(
        skew_join(page_nodes_df, repeated_nodes_df, ["node"], by=["page"])
        .groupBy("page")
        .agg(template)
    )
    discard(sites_df, repeated_nodes_df)
    return templates_df


def _merge_outlines(raw_outlines_df: DataFrame) -> DataFrame:
    """Deduplicate outlines by site and content, then merge them into a style tree."""
    canonical_outline = F.min(F.struct("features", "uses")).alias("copy")
    outlines_df = raw_outlines_df.groupBy("site", "content").agg(canonical_outline)
    outlines_df = materialize(
        outlines_df.select(
            F.xxhash64("site", "content").alias("outline"), "site", "copy.*"
        )
    )
    site_sizes_df = materialize(
        outlines_df.groupBy("site").agg(F.count("*").alias("site_pages"))
    )

    style_counts_df = (
        outlines_df.select("site", F.inline("uses"))
        .groupBy("site", "node", "style")
        .count()
    )
    nodes_df = style_counts_df.groupBy("site", "node").agg(
        F.sum("count").alias("pages"),
        F.count("style").alias("styles"),
        _entropy("count").alias("style_entropy"),
    )
    nodes_df = materialize(nodes_df)
    node_stats_df = nodes_df.join(_compute_content_entropies(outlines_df), "node")

    max_entropy = F.log(F.greatest("site_pages", F.lit(2)))
    content_score = 1 - F.col("content_entropy") / max_entropy
    presentation_score = (
        (1 - F.pow(_ATTENUATION, "styles")) * F.col("style_entropy") / max_entropy
    )
    tree_df = skew_join(
        node_stats_df, site_sizes_df, ["site"], by=["node"], keys_like=nodes_df
    ).select(
        "site",
        "node",
        (F.col("styles") == 0).alias("is_content"),
        "pages",
        "site_pages",
        F.round(content_score + (1 - content_score) * presentation_score, 6).alias(
            "importance"
        ),
    )
    tree_df = materialize(tree_df)
    discard(outlines_df, site_sizes_df, nodes_df)
    return tree_df


def _compute_content_entropies(outlines_df: DataFrame) -> DataFrame:
    """Compute ``content_entropy`` per ``node``: the length-weighted mean entropy of the blocks in its subtree.

    An outline that contains a content node also contains all of its ancestors. Each content node's totals are
    therefore assigned to one such outline and rolled up from child to parent, in one step per node at any depth.
    """
    common_aggs = [F.sum("chars").alias("chars"), F.min("outline").alias("outline")]
    features_df = outlines_df.select("outline", F.inline("features")).groupBy(
        "node", "feature"
    )
    features_df = features_df.agg(*common_aggs, _entropy("times").alias("entropy"))
    content_nodes_df = features_df.groupBy("node").agg(
        *common_aggs, F.expr("sum(chars * entropy) as spread")
    )
    totals_df = content_nodes_df.groupBy("outline").agg(
        F.collect_list(F.struct(*_SUBTREE_SUM_SCHEMA.names)).alias("totals")
    )
    hierarchy_df = select_aliased(
        outlines_df, outline="outline", nodes="uses.node", parents="uses.parent"
    )
    subtree_sums_df = map_batches(
        hierarchy_df.join(totals_df, "outline").select("nodes", "parents", "totals"),
        _sum_subtrees,
        _SUBTREE_SUM_SCHEMA,
    )
    return subtree_sums_df.groupBy("node").agg(
        F.expr("sum(spread) / sum(chars) as content_entropy")
    )


def _extract_host() -> Column:
    return F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))


def _entropy(count_col: str) -> Column:
    """Return an aggregate expression for the entropy, in nats, of the frequencies in ``count_col``."""
    return F.log(F.sum(count_col)) - F.sum(F.col(count_col) * F.log(count_col)) / F.sum(
        count_col
    )


class _Page:
    """A parsed page mapped onto its site's style tree.

    Attributes:
        node: The id of each element that is a tree node. Plain paragraphs, headings and lists are treated as text
            rather than as nodes.
        owner: Maps each element to the node element that its text is attributed to.
        article: The elements that the markup identifies as article content.
        weight: The markup-based weight of each element, from 0 (boilerplate) to 1.
    """

    def __init__(self, site: str | None, html: str | None):
        self.elements, self.blocks = parse_page(html or "")
        body, label_counts = self.elements[0], Counter()
        self.node = {body: _hash(site or "")}
        self.owner = {body: body}
        for element in self.elements[1:]:
            parent = self.owner[element] = self.owner[element.parent]
            is_text = element.tag in TEXT_BLOCK_TAGS
            if element.names or not is_text or parent is body:
                label = f"{self.node[parent]} {element.tag} {element.names}"
                label_counts[label] += not is_text and not element.names
                self.node[element], self.owner[element] = (
                    _hash(f"{label} {label_counts[label]}"),
                    element,
                )
        self.article, boilerplate = _classify_elements(self.elements, self.blocks)
        self.weight = dict.fromkeys(
            self.elements, _OUTSIDE_ARTICLE_WEIGHT if self.article else 1
        )
        self.weight |= dict.fromkeys(self.article, 1) | dict.fromkeys(boilerplate, 0)

    def content_node(self, owner: Element) -> int:
        return ~self.node[owner]

    def path(self, owner: Element | None) -> Iterator[Element]:
        """Yield a node followed by its ancestors."""
        while owner is not None:
            yield owner
            owner = self.owner.get(owner.parent)

    def outline(self) -> tuple[int, list[tuple], list[tuple]]:
        """Return the page's content hash, features and style usages, as defined in ``_OUTLINE_SCHEMA``.

        Each text block is a feature. Parent nodes are listed before their children.
        """
        feature_lengths = defaultdict(list)
        for block in self.blocks:
            feature_lengths[
                self.content_node(self.owner[block.element]), _hash(block.text)
            ].append(len(block.text))
        usages = {}
        for element, node in self.node.items():
            child_layout = [
                label
                for label, _ in groupby(
                    (child.tag, child.names) for child in element.children
                )
            ]
            parent = self.node[self.owner[element.parent]] if element.parent else None
            usages[node] = (node, _hash(repr(child_layout)), parent)
        for owner in dict.fromkeys(self.owner[block.element] for block in self.blocks):
            node = self.content_node(owner)
            usages[node] = (node, None, self.node[owner])
        content_hash = _hash(
            "\n".join(
                block.text for block in self.blocks if self.weight[block.element] == 1
            )
        )
        return (
            content_hash,
            [
                (*key, sum(lengths), len(lengths))
                for key, lengths in feature_lengths.items()
            ],
            list(usages.values()),
        )

    def main_text(self, template: Mapping[int, float], threshold: float) -> str:
        """Return the text that remains after pruning low-importance branches.

        The main content node and its ancestors are never pruned. It is the longest candidate in the marked article,
        retained even if the site's other pages are near-duplicates of this one. If there is no such candidate, it is
        the longest node that meets the importance threshold.
        """
        chars, link_chars = Counter(), Counter()
        for block in self.blocks:
            chars[self.owner[block.element]] += len(block.text)
            link_chars[self.owner[block.element]] += block.link_chars

        def compute_weight(owner: Element) -> float:
            non_link_ratio = 1 - link_chars[owner] / chars[owner]
            return self.weight[owner] * min(2 * non_link_ratio, 1)

        def compute_importance(owner: Element) -> float:
            return compute_weight(owner) * template.get(self.content_node(owner), 1)

        candidates = [owner for owner in chars if compute_weight(owner) >= threshold]
        important_owners = [
            owner for owner in candidates if compute_importance(owner) >= threshold
        ]
        main_owner = max(
            [owner for owner in candidates if owner in self.article]
            or important_owners,
            key=chars.get,
            default=None,
        )
        unpruned = set(self.path(main_owner))
        for element, node in self.node.items():
            is_reachable = (
                element.parent is None or self.owner[element.parent] in unpruned
            )
            if is_reachable and template.get(node, 1) >= threshold:
                unpruned.add(element)
        selected_owners = unpruned.intersection([main_owner, *important_owners])
        return "\n".join(
            block.text
            for block in self.blocks
            if self.owner[block.element] in selected_owners
        )


def _classify_elements(
    elements: list[Element], blocks: list[Block]
) -> tuple[set[Element], set[Element]]:
    """Return the sets of article and boilerplate elements, including descendants, based on the markup."""
    direct_chars, title_ancestors = Counter(), set()
    for block in blocks:
        direct_chars[block.element] += len(block.text)
    subtree_chars = direct_chars.copy()
    for element in reversed(elements[1:]):
        subtree_chars[element.parent] += subtree_chars[element]
        if element in title_ancestors or element.tag in ("h1", "main"):
            title_ancestors.add(element.parent)

    article, boilerplate = set(), set()
    for element in elements:
        boilerplate_markers = {
            element.tag
        } & _BOILERPLATE_TAGS | _BOILERPLATE_NAMES.intersection(element.names)
        if element.parent in article:
            boilerplate_markers.discard("header")
        # Classes such as "with-sidebar" can also appear on elements that wrap the whole article.
        wraps_article = (
            element in title_ancestors
            and 2 * subtree_chars[element] > subtree_chars[elements[0]]
        )
        if element.parent in boilerplate or (boilerplate_markers and not wraps_article):
            boilerplate.add(element)
        elif element.parent in article or element.tag in _ARTICLE_TAGS:
            article.add(element)

    # Teasers also use article tags, so only trust the markup if it covers the title or over a third of the
    # non-boilerplate text.
    content_chars = sum(
        count for element, count in direct_chars.items() if element not in boilerplate
    )
    is_main_article = (
        any(elem.tag == "h1" for elem in article)
        or 3 * sum(direct_chars[elem] for elem in article) > content_chars
    )
    return article if is_main_article else set(), boilerplate


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _outline_batches(batches: Batches) -> Batches:
    for batch in rechunk_batches(batches, "html"):
        yield rows_to_batch(
            (
                (page, site, *_Page(site, html).outline())
                for page, site, html in tuples(batch)
            ),
            _OUTLINE_SCHEMA,
        )


def _sum_subtrees(batches: Batches) -> Batches:
    def roll_up_totals(
        nodes: list[int], parents: list[int | None], totals: list[dict]
    ) -> Iterator[tuple]:
        chars = Counter({total["node"]: total["chars"] for total in totals})
        weighted_entropy = Counter({total["node"]: total["spread"] for total in totals})
        for node, parent in zip(reversed(nodes), reversed(parents), strict=True):
            if chars[node]:
                yield node, chars[node], weighted_entropy[node]
                chars[parent] += chars[node]
                weighted_entropy[parent] += weighted_entropy[node]

    for batch in batches:
        for start, stop in slice_by_size(
            batch["nodes"].value_lengths().to_numpy(), _SUM_BATCH_NODES
        ):
            yield rows_to_batch(
                (
                    row
                    for outline in tuples(batch[start:stop])
                    for row in roll_up_totals(*outline)
                ),
                _SUBTREE_SUM_SCHEMA,
            )


def _prune_boilerplate(batches: Batches, threshold: float) -> Batches:
    for batch in rechunk_batches(batches, "html"):
        text_rows = (
            (page_id, url, _Page(site, html).main_text(dict(template or ()), threshold))
            for page_id, url, html, site, template in tuples(batch)
        )
        yield rows_to_batch(text_rows, _TEXT_SCHEMA)
