"""Parse an HTML page into scored containers with normalised DOM paths, and extract its text without boilerplate.

The parser tolerates malformed markup and runs in linear time regardless of nesting depth.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Elements that may contain an article.
CONTAINERS = frozenset("article center div form main section td".split())
# Block-level elements, which delimit blocks of text.
BLOCKS = CONTAINERS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6
    header hgroup legend li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
# Void elements and document-level elements.
EMPTY_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Elements and ARIA roles that never contain article text.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Class and id keywords that indicate toolbars, notices, ads or user comments.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies disqus foot footer gdpr masthead modal navbar newsletter notice pager
    pagination popup promo related replies reply respond share sharing signup social sponsor sponsored subscribe tags
    toolbar topbar widget""".split()
)
# Keywords that indicate a menu or sidebar, but also appear on layout wrappers that contain one.
LAYOUT_WORDS = frozenset("menu nav navigation side sidebar".split())
# Boilerplate and layout keywords that can also describe a topic, as in "side-effects" or "market-share".
AMBIGUOUS_WORDS = frozenset(
    "advertising consent foot menu modal navigation notice related share sharing side social".split()
)
# Keywords that describe only an element's type or position, and so do not indicate a topic.
STRUCTURAL_WORDS = frozenset(
    """area article articles bar block bottom box button buttons col column container content entry icons item items
    left link links list main media news page panel post posts right section site stories this tools top wrap
    wrapper""".split()
)
# Keywords for an article's intro (title and lead) and for its byline (author, date and site).
INTRO_WORDS = frozenset(
    "abstract deck headline intro introduction lead lede standfirst subtitle summary title".split()
)
BYLINE_WORDS = frozenset(
    "author blog brand byline date dateline logo meta posted site".split()
)
# Class name prefixes that describe an element's context or topic rather than the element itself.
MODIFIER_PREFIXES = frozenset("category has is no tag with without".split())
# Class name suffixes that describe a state, as in "comments-open".
STATE_SUFFIXES = frozenset("closed disabled enabled open".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

PATH_SEPARATOR = " > "

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>])(?!\s*+/>).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RELEVANT_ATTRIBUTE = re.compile(
    r"\b(?:class|id|role|style|itemprop)\s*=|hidden", re.IGNORECASE
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")
# Eight digits already exceed the maximum code point, and Python refuses to parse integers with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SENTENCE_END = re.compile(r"""[.!?…。！？]["'”’)]*\Z""")

# Element kinds. A _DOUBTFUL class or id may indicate boilerplate or a topic; a _SUSPECT one indicates only boilerplate.
_PLAIN, _ARTICLE, _MAIN, _DOUBTFUL, _HEADER, _LAYOUT, _SUSPECT, _FURNITURE = range(8)
_KIND_OF_TAG = {"article": _ARTICLE, "main": _MAIN, "header": _HEADER, "form": _LAYOUT}
_KIND_OF_TAG |= dict.fromkeys(BOILERPLATE_TAGS, _FURNITURE)

# Fraction of a container's text weight that propagates to an enclosing plain container.
_INHERITED_SHARE = 0.5
# Score multiplier for containers that are marked up as an article or contain the page title.
_ARTICLE_BONUS = 3
# Link density at which a list or container with multiple links is classified as a menu.
_MENU_SHARE = 0.8
# An untitled form or layout wraps the article if it has this many times the text found outside potential boilerplate.
_WRAPPER_RATIO = 4
# Link density above which a _DOUBTFUL element is classified as boilerplate.
_LINKED_SHARE = 0.5
# Text with at least this many characters is treated as prose regardless of other signals.
_PROSE_CHARS = 120
# An article is a teaser if it scores below this fraction of the best article on the same path.
_TEASER_SHARE = 0.5


class _TagInfo(NamedTuple):
    """A parsed start tag: path step, kind, class and id keywords, and the words of an id that may match a heading."""

    step: str
    kind: int
    words: frozenset[str] = frozenset()
    anchor: Sequence[str] = ()


class _Element:
    """An HTML element and the range of text fragments that it spans.

    ``own`` counts characters outside links and nested containers, and ``nested`` is the weight of those containers.
    ``in_the_open`` means it is outside potential boilerplate; ``holds_parts`` means it contains an article or
    boilerplate. ``in_story`` is set inside an article element, ``in_article`` inside an article or main element, and
    ``in_header`` inside the header of either.
    """

    chars = link_chars = n_links = own = nested = score = path = end = 0
    titled = dropped = holds_parts = holds_controls = in_paragraph = in_article = (
        in_story
    ) = in_header = False
    in_the_open = keeps_text = True
    title: _Element | None = None
    heading: _Element | None = None

    def __init__(self, tag: str, name: _TagInfo, parent: _Element | None, start: int):
        self.tag = tag
        self.parent = parent
        self.start = start
        self.step, self.kind, self.words, self.anchor = name
        self.holds_main = self.kind == _MAIN
        if parent:
            self.in_paragraph = tag == "p" or (
                parent.in_paragraph and tag not in BOILERPLATE_TAGS
            )
            self.in_story = parent.in_story or self.kind == _ARTICLE
            self.in_article = parent.in_article or self.kind in (_ARTICLE, _MAIN)
            self.in_the_open = parent.in_the_open and self.kind <= _DOUBTFUL
            if parent.in_header:
                self.in_header = True
                self.keeps_text = (
                    parent.keeps_text
                    or tag == "p"
                    or tag in HEADINGS
                    or self.is_opening
                )
            elif self.kind == _HEADER and parent.in_article:
                self.in_header, self.keeps_text = True, False

    @property
    def is_opening(self) -> bool:
        """Whether the element's class or id marks it as an article title or lead."""
        return not INTRO_WORDS.isdisjoint(self.words) and BYLINE_WORDS.isdisjoint(
            self.words
        )


class _PageStats(NamedTuple):
    """Total page characters, plus non-link characters and article markers outside potential boilerplate."""

    chars: int
    open_chars: int
    has_article: bool
    has_titled_article: bool

    @classmethod
    def of(cls, elements: Sequence[_Element]) -> _PageStats:
        """Compute page statistics from elements that have not been scored yet."""
        unflagged = [element for element in elements if element.in_the_open]
        article_tags = {element.tag for element in unflagged if element.in_article}
        unflagged_chars = sum(
            element.own for element in unflagged if element.tag != "a"
        )
        return cls(
            sum(element.own for element in elements),
            unflagged_chars,
            bool(article_tags),
            "h1" in article_tags,
        )


def _parse_start_tag(tag: str, attributes: str) -> _TagInfo:
    """Parse and classify a start tag. The path step has its numbers normalised and its class names sorted."""
    kind = _KIND_OF_TAG.get(tag, _PLAIN)
    if not attributes or not _RELEVANT_ATTRIBUTE.search(attributes):
        return _TagInfo(tag, kind)
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids: they mirror the heading text, so "side-effects" or "related-work" would be false positives.
    ids = [] if tag in HEADINGS else attrs.get("id", "").split()
    selectors = {f".{name}" for name in attrs.get("class", "").split()} | {
        f"#{name}" for name in ids
    }
    name_words = {
        name: words
        for name in selectors
        if _is_element_name(words := _split_words(name))
    }
    words, role = (
        frozenset(word for words in name_words.values() for word in words),
        attrs.get("role", "").lower(),
    )
    name_kinds = {
        name: name_kind
        for name, words in name_words.items()
        if (name_kind := _classify_name(words))
    }
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE.search(attrs.get("style", ""))
    )
    anchor = ()
    max_kind = max(name_kinds.values(), default=_PLAIN)
    if hidden or kind == _FURNITURE or role in BOILERPLATE_ROLES:
        kind = _FURNITURE
    elif kind == _MAIN or role == "main":
        kind = _MAIN
    elif max_kind > _DOUBTFUL or (max_kind and kind == _PLAIN):
        kind, anchor = max_kind, (
            name_words[max(name_kinds)] if max(name_kinds).startswith("#") else ()
        )
    elif "header" in words and tag in CONTAINERS:
        kind = _HEADER
    elif role == "article" or attrs.get("itemprop") == "articleBody":
        kind = _ARTICLE
    return _TagInfo(
        tag + "".join(sorted({_DIGITS.sub("0", name) for name in name_words})),
        kind,
        words,
        anchor,
    )


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _classify_name(words: Sequence[str]) -> int:
    keywords = BOILERPLATE_WORDS.intersection(words) | LAYOUT_WORDS.intersection(words)
    if not keywords:
        return _PLAIN
    if keywords <= AMBIGUOUS_WORDS and set(words) - keywords - STRUCTURAL_WORDS:
        return _DOUBTFUL
    return _LAYOUT if keywords <= LAYOUT_WORDS else _SUSPECT


def _is_element_name(words: Sequence[str]) -> bool:
    return MODIFIER_PREFIXES.isdisjoint(words[:1]) and STATE_SUFFIXES.isdisjoint(
        words[-1:]
    )


def path_id(path: str) -> int:
    """Hash a DOM path to a signed 64-bit id."""
    return reduce(_extend_path_hash, path.split(PATH_SEPARATOR) if path else (), 0)


def _extend_path_hash(path: int, step: str) -> int:
    return xxh64_intdigest(step.encode(), path % 2**64) - 2**63


class Page:
    """A parsed HTML page. Containers have paths such as ``div#page > div.post.post-0``; the root path is empty."""

    def __init__(self, markup: str):
        self._pieces: list[str] = []
        self._root = _Element("", _TagInfo("", _PLAIN), None, 0)
        self._inner_first: list[_Element] = []
        self._containers = [self._root]
        self._parse(_LONG_REFERENCE.sub(r"&#\1", markup))
        self._score()
        self._place()

    def best_path(self) -> str | None:
        """Return the path of the highest-scoring container, or None if the page has no content text."""
        element = max(reversed(self._containers), key=lambda container: container.score)
        if not element.score:
            return None
        steps = []
        while element.parent:
            steps.append(element.step)
            element = element.parent
        return PATH_SEPARATOR.join(reversed(steps))

    def path_ids(self) -> list[int]:
        """Return the sorted, distinct ``path_id`` values of the page's containers."""
        return sorted({container.path for container in self._containers})

    def text_at(self, path: str | int) -> str | None:
        """Extract the article text at a path or ``path_id``, or return None if no container matches.

        Matching containers are concatenated in document order after any preceding title and lead. Teasers are excluded.
        """
        target_id = path_id(path) if isinstance(path, str) else path
        matches = sorted(
            (elem for elem in self._containers if elem.path == target_id),
            key=lambda elem: elem.start,
        )
        if not matches:
            return None
        if matches[0].kind == _ARTICLE:
            return self._text_of(_drop_teasers(matches))
        return self._text_of([*self._opening(matches[0]), *matches])

    def _opening(self, body: _Element) -> list[_Element]:
        """Find titles and leads among the preceding siblings of a container and of its non-top-level ancestors."""
        ancestors, current = set(), body
        while (
            current.parent and current.kind not in (_ARTICLE, _MAIN) and not body.title
        ):
            if current is body or current.parent.parent:
                ancestors.add(current.parent)
            current = current.parent
        preceding = (
            elem
            for elem in self._inner_first
            if elem.end <= body.start and elem.parent in ancestors
        )
        return [
            elem
            for elem in preceding
            if elem.is_opening or (elem.tag == "h1" and elem.parent.parent)
        ]

    def _text_of(self, elements: Sequence[_Element]) -> str:
        blocks = (
            "".join(map(html.unescape, self._pieces[element.start : element.end]))
            for element in elements
        )
        return " ".join(" ".join(blocks).split())

    def _parse(self, markup: str) -> None:
        fragments, current, n_open = self._pieces, self._root, Counter()

        def close_element() -> _Element:
            current.end, current.chars = len(fragments), current.own
            n_open[current.tag] -= 1
            self._inner_first.append(current)
            if current.tag in BLOCKS:
                fragments.append(" ")
            return current.parent

        parts = _MARKUP.split(markup) + [None] * 4
        for text, closing, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text and current.keeps_text:
                fragments.append(text)
                current.own += len(text.strip())
            if not tag:
                continue
            tag = tag.lower()
            if closing and n_open[tag]:
                while current.tag != tag:
                    current = close_element()
                current = close_element()
            elif (
                closing
                or tag in EMPTY_TAGS
                or (attributes.endswith("/") and tag in BOILERPLATE_TAGS)
            ):
                if tag in ("br", "hr", "p"):
                    fragments.append(" ")
            else:
                info = _parse_start_tag(tag, attributes)
                if tag == "span" and n_open["pre"] and info.kind != _FURNITURE:
                    # In a code block, classes such as "comment" are for syntax highlighting.
                    info = info._replace(kind=_PLAIN)
                if tag in BLOCKS:
                    while current.in_paragraph or current.tag in IMPLIED_END_TAGS.get(
                        tag, ()
                    ):
                        current = close_element()
                    fragments.append(" ")
                elif tag == "a" == current.tag:
                    current = close_element()
                # Track other inline elements only if they may be dropped, or their end tag could close a dropped one.
                if (
                    tag in BLOCKS
                    or info.kind != _PLAIN
                    or n_open[tag]
                    or (tag == "a" and "href" in attributes.lower())
                ):
                    current = _Element(tag, info, current, len(fragments))
                    n_open[tag] += 1
        while current:
            current = close_element()

    def _score(self) -> None:
        """Score elements bottom-up, dropping boilerplate and propagating the remaining text counts to ancestors."""
        stats = _PageStats.of(self._inner_first)
        for element in self._inner_first[:-1]:
            if element.tag == "a":
                element.link_chars, element.n_links, element.own = element.chars, 1, 0
            elif element.tag == "h1":
                element.title, element.titled = element, True
            elif element.tag in HEADINGS:
                element.heading = element
            if element.anchor and self._is_titled_as_its_id(element):
                element.kind = _PLAIN
            parent, element.dropped = element.parent, _is_boilerplate(
                element, stats
            ) or self._is_credit(element)
            parent.holds_controls |= element.holds_controls or element.tag in (
                "button",
                "form",
                "iframe",
                "select",
            )
            is_landmark = element.kind in (_ARTICLE, _LAYOUT) or element.tag in (
                "aside",
                "footer",
                "nav",
            )
            parent.holds_parts |= is_landmark or element.holds_parts
            if element.dropped:
                continue
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.n_links += 0 if _is_reference_list(element) else element.n_links
            parent.title, parent.heading = (
                parent.title or element.title,
                parent.heading or element.heading,
            )
            parent.holds_main |= element.holds_main
            if element.tag in CONTAINERS:
                is_article = element.kind == _ARTICLE or element.titled
                weight = element.own + element.nested * (
                    1 if is_article else _INHERITED_SHARE
                )
                element.score = weight * (
                    _ARTICLE_BONUS if is_article or element.kind == _MAIN else 1
                )
                parent.nested += weight
            else:
                parent.own += element.own
                parent.nested += element.nested
                parent.titled |= element.titled
        self._root.score = self._root.own + self._root.nested * _INHERITED_SHARE

    def _is_titled_as_its_id(self, element: _Element) -> bool:
        """Return whether the id is a section anchor: the element is inside a heading, or its heading matches the id."""
        if element.parent.tag in HEADINGS:
            return True
        heading = element.heading if element.kind == _DOUBTFUL else None
        return (
            bool(heading)
            and heading.chars < _PROSE_CHARS
            and _split_words(self._text_of([heading])) == element.anchor
        )

    def _is_credit(self, element: _Element) -> bool:
        """Return whether the element is an article header paragraph with metadata (byline, date) rather than a lead."""
        if (
            not element.in_header
            or element.tag != "p"
            or element.is_opening
            or element.parent.keeps_text
        ):
            return False
        is_prose = element.chars >= _PROSE_CHARS or _SENTENCE_END.search(
            self._text_of([element])
        )
        return not (
            is_prose and BYLINE_WORDS.isdisjoint(element.words | element.parent.words)
        )

    def _place(self) -> None:
        """Assign path ids top-down and clear boilerplate text."""
        for element in reversed(self._inner_first[:-1]):
            if element.parent.dropped:
                element.dropped = True
            elif element.dropped:
                self._pieces[element.start : element.end] = [""] * (
                    element.end - element.start
                )
            else:
                element.path = _extend_path_hash(element.parent.path, element.step)
                if element.tag in CONTAINERS:
                    self._containers.append(element)


def _drop_teasers(articles: Sequence[_Element]) -> list[_Element]:
    best = max(articles, key=lambda article: (article.title is not None, article.score))
    candidates = (article for article in articles if article.title or not best.title)
    return [
        article for article in candidates if article.score >= _TEASER_SHARE * best.score
    ]


def _is_reference_list(element: _Element) -> bool:
    """Return whether the element is a list that belongs to the article body, even if it contains only links."""
    return element.tag in ("ol", "ul") and (
        element.in_story or (element.in_article and element.parent.own > 0)
    )


def _is_article_wrapper(element: _Element, stats: _PageStats) -> bool:
    """Return whether apparent boilerplate, such as a form or a "sidebar-right" element, actually wraps the article."""
    if element.holds_main or (
        element.title
        and 3 * element.chars > stats.chars
        and not stats.has_titled_article
    ):
        return True
    has_most_text = (
        element.chars - element.link_chars > _WRAPPER_RATIO * stats.open_chars
    )
    return (
        element.kind == _LAYOUT
        and element.holds_parts
        and has_most_text
        and not stats.has_article
    )


def _is_boilerplate(element: _Element, stats: _PageStats) -> bool:
    if element.kind in (_LAYOUT, _SUSPECT):
        return not _is_article_wrapper(element, stats)
    if element.kind == _DOUBTFUL:
        is_call_to_action = element.holds_controls and element.chars < _PROSE_CHARS
        return is_call_to_action or element.link_chars > _LINKED_SHARE * element.chars
    if (
        element.kind == _PLAIN
        and element.n_links > 1
        and (element.tag in CONTAINERS or element.tag in ("ol", "ul"))
    ):
        is_menu = element.link_chars >= _MENU_SHARE * element.chars
        return is_menu and not element.title and not _is_reference_list(element)
    return element.kind == _FURNITURE or (
        element.kind == _HEADER and not element.in_header
    )
