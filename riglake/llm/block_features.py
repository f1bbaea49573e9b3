"""Block features for the content extraction model: ancestor tags and attributes, text statistics and page position."""

import functools
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from riglake.llm.blocks import Block, Element

FEATURE_COUNT = 1 << 14
# Edge types between consecutive blocks: siblings, close in the DOM, far apart, or across a boilerplate boundary.
_SIBLINGS, _NEAR, _FAR, _BORDER = range(EDGE_KINDS := 4)

# Tags and class, id and role keywords that commonly mark main content and boilerplate.
CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
BOILERPLATE_PATTERN = re.compile(
    r"(?:ad|alert|banner|cta|foot|head|login|meta|modal|popup|search|side|tag|toc|top)s?$"
    r"|advert|aside|breadcrumb|cmt|comment(?!ary)|complementary|consent|contentinfo|cookie|copyright|dialog|disclaim"
    r"|discussion|disqus|footer|gdpr|header|legal|masthead|menu|nav|newsletter|notice|pager|pagination|promo"
    r"|recommend|related|repl[yi]|respon(?:d|se)|shar[ei]|sidebar|signup|social|sponsor|subscri|teaser|toolbar"
    r"|topbar|widget"
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class ElementContext(NamedTuple):
    """Hashed features and content/boilerplate flags accumulated from an element and its ancestors."""

    features: frozenset[int]
    in_content: bool
    in_furniture: bool


def build_element_contexts(
    blocks: list[Block], elements: list[Element]
) -> dict[Element, ElementContext]:
    non_link_chars = Counter()
    for block in blocks:
        non_link_chars[block.element] += len(block.text) - block.linked
    first_article = next(
        (element for element in elements if element.tag == "article"), None
    )
    content_ancestors = {
        element.parent
        for element in elements
        if element.tag in ("main", "h1") or element is first_article
    }
    for element in reversed(elements):
        non_link_chars[element.parent] += non_link_chars[element]
        if element in content_ancestors:
            content_ancestors.add(element.parent)

    contexts = {None: ElementContext(frozenset(), False, False)}
    for element in elements:
        names = " ".join(
            element.attributes.get(name) or ""
            for name in ("class", "id", "role", "itemprop")
        )
        # A wrapper around most of the page may have a class like "with-sidebar" without being a sidebar itself.
        is_large = (
            element.tag in CONTENT_TAGS
            or 2 * non_link_chars[element] > non_link_chars[None]
        )
        is_frame = element.tag in ("html", "body", "main") or (
            element in content_ancestors and is_large
        )
        contexts[element] = _inherit_context(
            contexts[element.parent], element.tag, names, is_frame
        )
    return contexts


@functools.lru_cache(maxsize=1 << 14)
def _inherit_context(
    outer: ElementContext, tag: str, names: str, is_frame: bool
) -> ElementContext:
    words = [word.lower() for word in _NAME_WORD.findall(names)]
    boilerplate_markers = {
        word for word in words if BOILERPLATE_PATTERN.match(word)
    } | ({tag} & BOILERPLATE_TAGS)
    if outer.in_content:
        boilerplate_markers -= {"head", "header"}
    is_boilerplate = bool(boilerplate_markers) and not is_frame
    is_content = not is_boilerplate and (
        tag in CONTENT_TAGS or not CONTENT_WORDS.isdisjoint(words)
    )
    own_features = [
        f"in {'div' if is_frame and boilerplate_markers else tag} {outer.in_content}",
        *(f"named {word}" for word in words if not is_frame),
    ]
    return ElementContext(
        outer.features.union(map(_hash_feature, own_features)),
        outer.in_content or is_content,
        outer.in_furniture or is_boilerplate,
    )


def extract_block_features(
    blocks: list[Block], contexts: dict[Element, ElementContext]
) -> Iterator[tuple[list[int], int]]:
    """Yield each block's hashed features and the type of its edge to the previous block."""
    non_link_chars, link_chars = Counter(), Counter()
    for block in blocks:
        link_chars[block.element.parent] += block.linked
        if not contexts[block.element].in_furniture:
            non_link_chars[block.element.parent] += len(block.text) - block.linked
    main_container, max_chars = max(
        non_link_chars.items(), key=lambda entry: entry[1], default=(None, 0)
    )
    # The site name may also be an <h1>, so use the last one before the main content ends as the title.
    content_end = max(
        (i for i, block in enumerate(blocks) if block.element.parent is main_container),
        default=0,
    )
    headings = (block for block in blocks[content_end::-1] if block.element.tag == "h1")
    title = next(
        (block for block in headings if not contexts[block.element].in_furniture), None
    )
    has_content = any(contexts[block.element][1:] == (True, False) for block in blocks)

    in_main = _within(contexts, {main_container})
    in_title_parent = _within(contexts, {title and title.element.parent})
    articles = {element for element in list(contexts)[1:] if element.tag == "article"}
    in_article = _within(
        contexts,
        {element for element in articles if not contexts[element].in_furniture},
    )
    title_in_article = title is not None and in_article[title.element]

    previous = None
    title_relation = "before" if title else "no"
    for i, block in enumerate(blocks):
        element, text, context = block.element, block.text, contexts[block.element]
        parent = element.parent
        title_relation = "after" if block is title else title_relation
        feature_names = [
            f"tag {element.tag} {in_main[element]}",
            f"zone {context.in_content} {context.in_furniture} {has_content}",
            f"furniture {context.in_furniture}",
            f"article {in_article[element]} {title_in_article} {context.in_furniture}",
            f"place {in_main[element]} {in_title_parent[element]} {title_relation} {context.in_furniture}",
            f"core child {parent is main_container} {block is title}",
            f"sibling prose {5 * non_link_chars[parent] // (max_chars + 1)}",
            f"sibling links {4 * link_chars[parent] // (link_chars[parent] + non_link_chars[parent] + 1)}",
            f"length {len(text).bit_length()}",
            f"links {-(-3 * block.linked // len(text))} {block.linked == len(text)}",
            f"sentence {text[-1] in '.!?'}",
            f"copyright {'©' in text}",
            f"edge {i == 0} {i == len(blocks) - 1}",
        ]
        yield [*context.features, *map(_hash_feature, feature_names)], _classify_edge(
            previous or element, element, contexts
        )
        previous = element


def _classify_edge(
    previous: Element, current: Element, contexts: dict[Element, ElementContext]
) -> int:
    if contexts[previous].in_furniture != contexts[current].in_furniture:
        return _BORDER
    if previous.parent is current.parent:
        return _SIBLINGS
    ancestors = [
        {element.parent, element.parent and element.parent.parent}
        for element in (previous, current)
    ]
    return _NEAR if set.intersection(*ancestors) else _FAR


def _within(
    contexts: dict[Element, ElementContext], roots: set[Element | None]
) -> dict[Element, bool]:
    """Map each element to whether it is one of ``roots`` or a descendant of one."""
    in_subtree = {None: False}
    for element in list(contexts)[1:]:
        in_subtree[element] = element in roots or in_subtree[element.parent]
    return in_subtree


@functools.lru_cache(maxsize=1 << 16)
def _hash_feature(name: str) -> int:
    return zlib.crc32(name.encode()) % FEATURE_COUNT
