"""Per-block features and pairwise label costs for classifying HTML blocks as content or boilerplate."""

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np

from marketloom.llm.html_blocks import Block, Element, tree_distance

# Features range from 0 to 1. Each weight is the feature's contribution to the log-odds of content before training.
PRIOR_WEIGHTS = {
    "constant": -2.5,
    "length": 1.5,
    "ends_sentence": 0.5,
    "link_share": -6.5,
    "stock_phrase": -2.5,
    "is_title": 4.0,
    "in_core": 4.0,
    "beside_core": 1.0,
    "in_article": 2.5,
    "outside_article": -2.0,
    "in_furniture": -14.0,
}
# Penalties, in log-odds, for assigning different labels to adjacent blocks and to matching non-adjacent siblings.
NEIGHBOR_BOND, SIBLING_BOND = 2.5, 1.0

# Tags, and words in classes, ids and roles, that indicate boilerplate or content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo rail recommended related replies reply respond responses search share sharing side sidebar signup social "
    "sponsor sponsored subscribe tags teaser toolbar topbar trending widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story".split())
# Classes such as 'has-sidebar' or 'tag-cookies' describe an element's contents or topic, not its role.
_QUALIFIER = re.compile(
    r"(?<!\S)(?:tag|category)-\S*|(?<![a-z])(?:has|with|without|no)[-_]\S*"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_BOILERPLATE_PHRASE = re.compile(
    "©|all rights reserved|privacy policy|terms of (?:use|service)|uses? cookies|advertisement|sponsored|subscribe|"
    "newsletter|sign (?:in|up)|log ?in|read more|share (?:this|on)|follow us|leave a (?:comment|reply)|powered by"
)
_ARTICLE_TAGS = ("article", "main")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = _HEADINGS | frozenset("blockquote dd dl dt li ol p pre ul".split())

_PARAGRAPH_CHARS = 200
_MAX_TREE_DISTANCE = 12


def block_features(
    blocks: list[Block], elements: list[Element], read_markup: bool = True
) -> np.ndarray:
    """Return one row of ``PRIOR_WEIGHTS`` features per block. ``read_markup=False`` ignores semantic markup hints."""
    boilerplate = _find_boilerplate_elements(blocks, elements) if read_markup else set()
    prose = [block for block in blocks if block.element not in boilerplate]
    core = _find_main_containers(
        prose,
        elements,
        set(filter(_is_named_content, elements)) if read_markup else set(),
    )
    articles = _find_article_elements(core, elements) if read_markup else set()
    in_core = _subtree_elements(core, elements)
    in_article = _subtree_elements(articles, elements)
    title = _find_title(prose, in_core)
    core_parents = {element.parent for element in core}

    def extract_features(block: Block) -> tuple:
        element, n_chars = block.element, len(block.text)
        return (
            1,
            min(1, math.log(n_chars) / math.log(2 * _PARAGRAPH_CHARS)),
            block.text[-1] in '.!?…。！？।"”»',
            0 if block is title else (block.link_chars / n_chars) ** 2,
            n_chars < _PARAGRAPH_CHARS
            and _BOILERPLATE_PHRASE.search(block.text.lower()) is not None,
            block is title,
            element in in_core,
            element not in in_core and _nearest_container(element) in core_parents,
            element in in_article,
            bool(articles) and element not in in_article and block is not title,
            element in boilerplate,
        )

    return np.array([extract_features(block) for block in blocks], float).reshape(
        -1, len(PRIOR_WEIGHTS)
    )


def pairwise_costs(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield (i, j, label disagreement cost) for adjacent blocks (decaying with tree distance) and matching siblings."""
    last_seen = {}
    for i, block in enumerate(blocks):
        if i:
            yield i - 1, i, NEIGHBOR_BOND / _block_distance(
                blocks[i - 1].element, block.element
            ) ** 2
        signature = (block.element.parent, block.element.tag, block.element.names)
        if block.element.tag in _TEXT_TAGS and last_seen.get(signature, i) < i - 1:
            yield last_seen[signature], i, SIBLING_BOND
        last_seen[signature] = i


def _block_distance(one: Element, other: Element) -> int:
    """Return 1 for paragraphs in the same container, increasing with each step between containers or out of a list."""
    return 1 + max(
        tree_distance(
            _nearest_container(one), _nearest_container(other), _MAX_TREE_DISTANCE
        ),
        tree_distance(one, other, _MAX_TREE_DISTANCE) - 2,
    )


def _nearest_container(element: Element) -> Element:
    """Return the closest ancestor-or-self that is not a text element such as a paragraph or list."""
    while element.tag in _TEXT_TAGS:
        element = element.parent
    return element


def _name_words(element: Element) -> set[str]:
    return (
        {
            word.lower()
            for word in _NAME_WORD.findall(_QUALIFIER.sub(" ", element.names))
        }
        if element.names
        else set()
    )


def _is_named_content(element: Element) -> bool:
    return element.tag in _ARTICLE_TAGS or bool(_name_words(element) & _CONTENT_WORDS)


def _subtree_elements(roots: set[Element], elements: list[Element]) -> set[Element]:
    subtree = set(roots)
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _ancestry(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_boilerplate_elements(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return all elements in subtrees marked as boilerplate. Markers are ignored on an article's own header and on
    wrappers (e.g. a form around the whole page) that contain most of the prose and the first ``main`` or ``h1``.
    """
    chars = Counter()
    for block in blocks:
        chars[block.element] += len(block.text) - block.link_chars
    for element in reversed(elements):
        chars[element.parent] += chars[element]
    first_by_tag = {element.tag: element for element in reversed(elements)}
    wrappers = {
        ancestor
        for tag in ("main", "h1")
        for ancestor in _ancestry(first_by_tag.get(tag))
    }
    in_article = _subtree_elements(
        {element for element in elements if element.tag in _ARTICLE_TAGS}, elements
    )

    def is_boilerplate(element: Element) -> bool:
        words = _name_words(element)
        markers = (words & _BOILERPLATE_WORDS) | ({element.tag} & _BOILERPLATE_TAGS)
        if markers == {"header"} and (
            element in in_article or words & (_CONTENT_WORDS - {"main"})
        ):
            return False
        return bool(markers) and not (
            element in wrappers
            and chars[element] > max(chars[None] / 2, _PARAGRAPH_CHARS)
        )

    return _subtree_elements(set(filter(is_boilerplate, elements)), elements)


def _find_main_containers(
    prose: list[Block], elements: list[Element], content_roots: set[Element]
) -> set[Element]:
    """Return the main content containers (the core): the one with the highest text density and its matching siblings.

    Text adds to its container's score, halved at each level up. It scores higher near the headline or under
    ``content_roots``, and lower the later it appears, so that a long comment thread does not outweigh its article.
    If the headline is inside an article element, only text inside that element is scored.
    """
    headline = next(
        (block.element for block in reversed(prose) if block.element.tag == "h1"), None
    )
    scope = _subtree_elements(
        {node for node in _ancestry(headline) if node.tag in _ARTICLE_TAGS}
        & content_roots,
        elements,
    )
    in_content = _subtree_elements(content_roots, elements)
    scores = Counter()
    ranks = {}
    for block in prose:
        if (chars := len(block.text) - 2 * block.link_chars) > 0 and (
            block.element in scope or not scope
        ):
            container = _nearest_container(block.element)
            rank = (
                ranks.setdefault(container, len(ranks))
                if chars > _PARAGRAPH_CHARS / 2
                else len(ranks)
            )
            near_headline = (
                headline is not None
                and tree_distance(container, _nearest_container(headline), 2) < 2
            )
            boost = (
                (1 + 2 * near_headline)
                * (1 + 2 * (container in in_content))
                / (2 + rank)
            )
            scores[container] += boost * chars * chars / (chars + _PARAGRAPH_CHARS / 4)
    if not scores:
        return set()
    for element in reversed(elements[1:]):
        scores[element.parent] += scores[element] / (2 if element.parent.parent else 4)
    best = max(reversed(elements), key=scores.__getitem__)
    signature = (best.parent, best.tag, best.names)
    include_siblings = best.names or best.tag in ("section", "article")
    return (
        {node for node in elements if (node.parent, node.tag, node.names) == signature}
        if include_siblings
        else {best}
    )


def _find_article_elements(core: set[Element], elements: list[Element]) -> set[Element]:
    """Return the ``article`` (or else ``main``) elements enclosing the core, falling back to any on the page."""
    for candidates in (
        [ancestor for element in core for ancestor in _ancestry(element)],
        elements,
    ):
        for tag in _ARTICLE_TAGS:
            if matches := {element for element in candidates if element.tag == tag}:
                return matches
    return set()


def _find_title(prose: list[Block], in_core: set[Element]) -> Block | None:
    """Return the title block, if any: the closest ``h1`` leading into the core, or an ``h2`` right at its start."""
    start = next((i for i, block in enumerate(prose) if block.element in in_core), -1)
    candidates = prose[max(start - 4, 0) : start + 1][::-1]
    for distance, block in enumerate(candidates):
        if block.element.tag == "h1" or (block.element.tag == "h2" and distance < 2):
            return block
        if block.link_chars > len(block.text) / 2:
            break
    return None
