"""Main content extraction from web pages by minimum-cut labelling.

A linear classifier scores each text block with its log odds of being content, which become the
block's source or sink capacity. Edges connect a block to the next block and to its next sibling,
with higher capacity the closer they are in the DOM tree. The minimum cut then keeps a short line
inside an article and drops a long one among menus, which the classifier alone would get wrong.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import attrgetter

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from feiralake.llm.html_blocks import HEADINGS, Block, Element, parse_blocks
from feiralake.llm.min_cut import minimum_cut
from feiralake.llm.runtime import stage_to_scratch, text_udf

Region = set[Element]

# Tags and class, id or role keywords that commonly mark content and boilerplate.
CONTENT_TAGS = frozenset("article main".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion foot footer gdpr header legal login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond search share sharing side sidebar signup social sponsor sponsored subscribe tags "
    "toolbar topbar widget".split()
)
# Tags used for prose rather than page layout.
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt li ol p pre table tbody th thead tr ul".split()
)

BLOCK_SEPARATOR = "\n\n"
FEATURES = (
    "log_chars link_share in_prose is_title in_content in_body in_boilerplate".split()
)

_weights = attrgetter(*FEATURES)
_EXAMPLE_ARROW_TYPE = pa.struct(
    {"label": pa.float64(), "features": pa.list_(pa.float64())}
)
_CAPACITY_PER_LOG_ODDS = 100
_MAX_TREE_DISTANCE = 8
# Scoring boosts for finding the main container: a character bonus for titles and a multiplier
# for marked content.
_TITLE_CHARS = 200
_CONTENT_FACTOR = 3
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as `has-sidebar` or `tag-cookies` do not identify an element's role.
_DESCRIPTION = re.compile(r"(?<![A-Za-z])(?:has|with|no|tag|category)[-_]\S*")


@dataclass(frozen=True)
class BlockModel:
    """Classifier weights and smoothness costs, all in log odds.

    `in_body` applies to blocks inside the element that contains most of the page's prose. The
    defaults are hand-tuned for common layouts; use `fit_block_model` to learn weights from data.
    """

    bias: float = -5.0
    log_chars: float = 0.6
    link_share: float = -4.5
    in_prose: float = 0.5
    is_title: float = 2.5
    in_content: float = 1.0
    in_body: float = 4.75
    in_boilerplate: float = -10.0
    adjacency: float = 1.0
    siblings: float = 0.5

    def log_odds(self, features: tuple[float, ...]) -> float:
        return self.bias + math.sumprod(_weights(self), features)


def extract_main_text(pages: DataFrame, model: BlockModel = BlockModel()) -> DataFrame:
    """Add `text`: the content blocks of each full `html` page, in order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null or empty
    markup and pages without content give an empty text; malformed markup is parsed best-effort.
    Rows are processed independently. An existing `text` column is replaced, other columns are
    preserved, and empty input gives empty output.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html or "", model) for html in htmls.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", text_udf(pages.sparkSession, extract_batch, "string")("html")
    )


def fit_block_model(examples: DataFrame, reg_param: float = 0.001) -> BlockModel:
    """Fit the classifier weights on all `examples`: pages with `html` and ground-truth `text`.

    A block is labelled content if it equals a block of `text`. Both classes must be present.
    """

    def label_batch(htmls: pa.Array, texts: pa.Array) -> pa.Array:
        pages = map(_label_blocks, htmls.to_pylist(), texts.to_pylist())
        return pa.array(list(pages), pa.list_(_EXAMPLE_ARROW_TYPE))

    return_type = "array<struct<label: double, features: array<double>>>"
    label_udf = text_udf(examples.sparkSession, label_batch, return_type)
    blocks = examples.select(inline(label_udf("html", "text")))
    training = stage_to_scratch(blocks).withColumn(
        "features", array_to_vector(col("features"))
    )
    lr_model = LogisticRegression(regParam=reg_param, maxIter=30).fit(training)
    weights = zip(FEATURES, lr_model.coefficients.toArray().tolist())
    return BlockModel(lr_model.intercept, **dict(weights))


def main_text(html: str, model: BlockModel = BlockModel()) -> str:
    blocks, features, boilerplate = _extract_block_features(html)
    terminal_capacities = [_to_capacity(model.log_odds(vector)) for vector in features]
    is_content = minimum_cut(
        terminal_capacities, _smoothness_edges(blocks, boilerplate, model)
    )
    return BLOCK_SEPARATOR.join(
        block.text for block, keep in zip(blocks, is_content) if keep
    )


def _extract_block_features(
    html: str,
) -> tuple[list[Block], list[tuple[float, ...]], Region]:
    """Return a page's blocks, their `FEATURES` vectors and the region marked as boilerplate."""
    blocks, elements = parse_blocks(html)
    content, boilerplate = _find_marked_regions(elements)
    candidate_blocks = [block for block in blocks if block.element not in boilerplate]
    regions = (*_find_article_regions(candidate_blocks, elements, content), boilerplate)
    features = [
        (
            math.log(len(block.text)),
            block.link_share,
            float(block.element.tag in PROSE_TAGS),
            float(block.element.tag == "h1"),
            *(float(block.element in region) for region in regions),
        )
        for block in blocks
    ]
    return blocks, features, boilerplate


def _label_blocks(html: str | None, text: str | None) -> list[tuple]:
    blocks, features, _ = _extract_block_features(html or "")
    content_texts = set((text or "").split(BLOCK_SEPARATOR))
    return [
        (float(block.text in content_texts), vector)
        for block, vector in zip(blocks, features)
    ]


def _to_capacity(log_odds: float) -> int:
    return round(log_odds * _CAPACITY_PER_LOG_ODDS)


def _find_marked_regions(elements: list[Element]) -> tuple[Region, Region]:
    """Return the elements in subtrees marked as content, and in those marked as boilerplate."""
    root = elements[0]
    wrappers = _find_article_wrappers(elements)
    content, boilerplate = set(), set()
    for element in elements[1:]:
        is_content, is_boilerplate = _classify_element(element.tag, element.names)
        if element.parent in boilerplate or is_boilerplate and element not in wrappers:
            boilerplate.add(element)
        if element.parent in content or is_content:
            content.add(element)
    # Keep the title in an article's own header, where it sits alongside dates and bylines.
    titles = {
        element
        for element in boilerplate
        if element.tag == "h1"
        and element.parent is not root
        and element.parent.parent in content
        and element.parent.parent not in boilerplate
    }
    return content, boilerplate - titles


def _find_article_wrappers(elements: list[Element]) -> Region:
    """Find elements that wrap `main`, or a title and most of the text, regardless of class or id."""
    ancestors_by_tag = {"main": set(), "h1": set()}
    for element in reversed(elements[1:]):
        for tag, ancestors in ancestors_by_tag.items():
            if element.tag == tag or element in ancestors:
                ancestors.add(element.parent)
    title_wrappers = {
        node for node in ancestors_by_tag["h1"] if 2 * node.chars > elements[0].chars
    }
    return ancestors_by_tag["main"] | {
        node for node in title_wrappers if node.tag != "header"
    }


@lru_cache(maxsize=4096)
def _classify_element(tag: str, names: str) -> tuple[bool, bool]:
    if tag == "body":
        return False, False
    words = {word.lower() for word in _NAME_WORD.findall(_DESCRIPTION.sub("", names))}
    return (
        tag in CONTENT_TAGS or bool(words & CONTENT_WORDS),
        tag in BOILERPLATE_TAGS or tag != "main" and bool(words & BOILERPLATE_WORDS),
    )


def _find_article_regions(
    blocks: list[Block], elements: list[Element], content: Region
) -> tuple[Region, Region]:
    """Return the marked content region enclosing the main text, and the article body region.

    The body is the whole enclosing `article` if there is one, and otherwise the main container and
    its siblings with the same tag and names.
    """
    container = _find_main_container(blocks, elements, content)
    path_to_root = [container]
    while path_to_root[-1].parent:
        path_to_root.append(path_to_root[-1].parent)
    marked = [
        node for node in path_to_root if _classify_element(node.tag, node.names)[0]
    ]
    if articles := [node for node in marked if node.tag == "article"]:
        article = _with_descendants(articles[:1], elements)
        return article, article
    sibling_key = attrgetter("parent", "tag", "names")
    merge_siblings = container.names or container.tag == "section"
    body_roots = (
        [node for node in elements if sibling_key(node) == sibling_key(container)]
        if merge_siblings
        else [container]
    )
    ancestors = [node for node in marked if node is not container]
    return _with_descendants(ancestors[:1] or marked, elements), _with_descendants(
        body_roots, elements
    )


def _find_main_container(
    blocks: list[Block], elements: list[Element], content: Region
) -> Element:
    """Find the layout element with the most prose within two levels, favouring one with a title."""
    root = elements[0]
    containers = {root: root}
    for element in elements[1:]:
        containers[element] = (
            containers[element.parent] if element.tag in PROSE_TAGS else element
        )
    scores = Counter({root: 0})
    child_scores = defaultdict(Counter)
    for block in blocks:
        score = len(block.text) + _TITLE_CHARS * (block.element.tag == "h1")
        score *= (1 - block.link_share) * (
            _CONTENT_FACTOR if block.element in content else 1
        )
        nearest = containers[block.element]
        outer = containers[nearest.parent or root]
        scores[nearest] += score
        if outer is not nearest:
            # Text directly inside a layout element may be a paragraph of the enclosing container.
            weight = 0.75 if nearest is block.element else 0.5
            child_scores[outer][nearest.tag, nearest.names] += score * weight
    for outer, group_scores in child_scores.items():
        scores[outer] += max(group_scores.values())
    # A title with no accompanying text is the site title, so its container is not a candidate.
    candidates = {
        containers[block.element] for block in blocks if block.element.tag != "h1"
    }
    candidates |= {
        root,
        *(containers[node.parent] for node in candidates if node.parent),
    }
    return max(scores, key=lambda node: scores[node] * (node in candidates))


def _with_descendants(roots: list[Element], elements: list[Element]) -> Region:
    region = set(roots)
    for element in elements:
        if element.parent in region:
            region.add(element)
    return region


def _smoothness_edges(
    blocks: list[Block], boilerplate: Region, model: BlockModel
) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges between consecutive blocks and between sibling blocks.

    Edges never cross a boilerplate boundary, so an ad cannot affect the surrounding text's label.
    """
    last_block, last_child = {}, {}
    for index, block in enumerate(blocks):
        is_boilerplate = block.element in boilerplate
        parent = block.element.parent
        if (previous := last_block.get(is_boilerplate)) is not None:
            distance = _tree_distance(blocks[previous].element, block.element)
            yield previous, index, _to_capacity(
                model.adjacency * 0.5 ** max(distance - 2, 0)
            )
        if (sibling := last_child.get((is_boilerplate, parent))) is not None:
            yield sibling, index, _to_capacity(model.siblings)
        last_block[is_boilerplate] = last_child[is_boilerplate, parent] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
        distance += 1
    return distance
