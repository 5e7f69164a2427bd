"""Split an HTML page into text blocks, each with its preceding tags and a markup-based classification.

Boilerplate (page *furniture*) is detected from an element's tag, role, class, id or leading heading.
This can give false positives: a form or a "content-sidebar-wrap" may contain the whole page. An element
that contains the page's only article is treated as a *wrapper*, and the page is reparsed without flagging it.
Inside an article, a class or id marks boilerplate only on a full match, such as "comment-list". A partial
match, such as "social-impact", flags its blocks as *suspect*, to be resolved by repetition across the host.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from itertools import takewhile
from typing import NamedTuple

# Inline elements do not end a block, void elements have no content, and boilerplate is never main content.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select svg template "
    "video".split()
)
# Roles and class/id tokens that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Generic layout tokens that can accompany a boilerplate token without changing its meaning.
LAYOUT_NAMES = frozenset(
    "area articles bar block body bottom box button buttons container content form global inner item items left link "
    "links list main page panel posts reader right section site slot stories text thread top unit user wrap "
    "wrapper".split()
)
# Tokens that introduce a state or topic, as in "has-sidebar", rather than the element's purpose.
QUALIFIERS = frozenset("category has is no tag with".split())
# Elements that group blocks into a page section.
CONTAINER_TAGS = frozenset("article body div main section td".split())
# Tokens that distinguish an article header, such as "entry-header", from the site header.
ARTICLE_NAMES = frozenset("article entry post story".split())
# Ad labels, and headings that start a comments or related-articles section.
ADVERT_LABELS = frozenset("advertisement anzeige publicidad publicité".split())
BOILERPLATE_HEADINGS = re.compile(
    r"""[\W\d]* (?: (?:(?:all|no|one|readers?|user)\W+)? (?:comments?|comentarios?|commentaires?|kommentare?)
                  | (?<=\d\ ) (?:replies|responses) | leave\ a\ (?:comment|reply)
                  | related\ (?:articles|posts|stories) ) [\W\d]*""",
    re.VERBOSE | re.IGNORECASE,
)
MAX_LABEL_CHARS = 40
MAX_LINK_SHARE = 0.7

# Matches comments, raw-text elements, declarations and tags. Unclosed constructs extend to the end of the input.
_MARKUP = re.compile(
    r"""<(?: !-- .*? (?: --> | \Z )
           | (script|style|textarea|title) (?=[\s/>]) .*? (?: </\1 (?=[\s/>]) [^>]*+ >? | \Z )
           | (/?) ([a-z] [^\s/>]*+) ((?: [^>=]++ | = \s*+ (?: "[^"]*+" | '[^']*+' )? )*+) >?
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Numbered ids and data attributes, which differ between otherwise identical sibling elements.
_NUMBERED_ATTRIBUTE = re.compile(
    r"""\b(?:id|data-[\w-]{1,40})=["']?[A-Za-z_-]{0,40}[0-9][\w-]*+["']?"""
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numeric character references too long to be valid code points, which Python can refuse to convert.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,};?")
_HOME_PAGE = re.compile(r"(?:(?:https?:)?//[^/]+)?/?(?:index\.\w+)?#?")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_HIDDEN_TAGS = frozenset("dialog noscript template".split())
# These elements have their own headings, so they count as wrappers only if their content is marked as an article.
_PAGE_CHROME_TAGS = frozenset("aside footer header nav".split())
_ROOT_TAG = ""
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())


class Zone(IntEnum):
    """Markup-based classification of a block, ordered from least to most likely to be main content."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """Whitespace-normalized text between two block boundaries, with the tags since the previous block.

    Blocks in the same container element share a ``container`` id. If that container holds the main content,
    the content spans the blocks from ``scope_start`` up to ``scope_end``. This range covers the container,
    or its parent if the container has siblings of the same kind.
    """

    tags: str
    text: str
    zone: Zone
    is_headline: bool
    is_suspect: bool
    container: int
    scope_start: int
    scope_end: int


def split_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order. Malformed markup is parsed on a best-effort basis."""
    tokens = _MARKUP.split(
        _OVERSIZED_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff"))
    )
    parser = _BlockParser(tokens)
    if wrappers := _find_wrappers(parser):
        parser = _BlockParser(tokens, wrappers)

    container_ids = {
        container: index
        for index, container in enumerate(dict.fromkeys(parser.containers))
    }
    sibling_counts = Counter(
        (container.parent, container.kind)
        for container in container_ids
        if container.zone != Zone.ARTICLE
    )
    scopes = (
        node.parent if sibling_counts[node.parent, node.kind] > 1 else node
        for node in parser.containers
    )
    return [
        Block(*block, container_ids[container], scope.start, scope.end)
        for block, container, scope in zip(parser.blocks, parser.containers, scopes)
    ]


@dataclass(slots=True, eq=False)
class _Container:
    kind: tuple
    zone: Zone
    parent: "_Container | None"
    start: int
    end: int = 0
    is_titled: bool = False


class _TagInfo(NamedTuple):
    """Element properties derived from its start tag."""

    zone: Zone = Zone.UNMARKED
    is_furniture: bool = False
    is_only_hinted: bool = False
    is_hidden: bool = False
    is_header: bool = False
    names_story: bool = False
    is_link: bool = False
    leads_home: bool = False


@dataclass(slots=True, eq=False)
class _Furniture:
    """A boilerplate element, with its tag index (``number``) and nearest boilerplate ancestor (``around``).

    If ``is_certain`` is set, the element cannot be a wrapper. ``shows_title`` marks an article header, whose
    main heading counts as article content while its byline does not.
    """

    number: int
    tag: str
    around: "_Furniture | None"
    is_certain: bool
    shows_title: bool


@dataclass(slots=True)
class _Element:
    """An open element. Its text is assigned to ``zone`` unless ``furniture`` marks it as boilerplate."""

    tag: str
    zone: Zone
    furniture: _Furniture | None
    link: _TagInfo | None
    container: _Container
    first_block: int
    is_suspect: bool = False


class _BlockParser:
    def __init__(
        self, tokens: list[str | None], wrappers: frozenset[int] = frozenset()
    ):
        self.blocks: list[tuple[str, str, Zone, bool, bool]] = []
        # Whether an article element and a heading, respectively, were found outside boilerplate.
        self.has_article = self.has_heading = False
        self.containers: list[_Container] = []
        # Non-menu blocks of each boilerplate element, as (text length, enclosing zone, is_heading).
        self.furnished: dict[_Furniture, list[tuple[int, Zone, bool]]] = defaultdict(
            list
        )
        self._wrappers = wrappers
        self._open = [
            _Element(
                _ROOT_TAG,
                Zone.UNMARKED,
                None,
                None,
                _Container((), Zone.UNMARKED, None, 0),
                0,
            )
        ]
        self._depth = {_ROOT_TAG: 1}
        self._tags: list[str] = []
        self._pieces: list[str] = []
        self._linked = 0
        self._owner = self._open[0]
        self._last_told: _Container | None = None

        self._add_text(tokens[0])
        for tag_index, (closing_slash, tag, attributes, text) in enumerate(
            zip(*(tokens[i::5] for i in range(2, 6)))
        ):
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag_index, tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_tag(_ROOT_TAG)

    def _start_tag(self, tag_index: int, tag: str, attributes: str) -> None:
        is_block = tag not in INLINE_TAGS
        if is_block:
            self._end_block()
            self._tags.append(f"<{tag}>")
        if tag in VOID_TAGS or (is_block and attributes.endswith("/")):
            return
        current_tag = self._open[-1].tag
        if (current_tag == "p" and is_block) or (
            current_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
        ):
            self._close_up_to(current_tag)

        parent = self._open[-1]
        tag_info = _classify_tag(tag, attributes)
        zone = max(parent.zone, tag_info.zone)
        container = parent.container
        is_exempt = self._is_spared(tag, tag_info, zone)
        boilerplate = self._furniture_of(
            tag_index,
            tag,
            tag_info._replace(is_furniture=False) if is_exempt else tag_info,
        )
        effective_zone = Zone.FURNITURE if boilerplate else zone
        self.has_article |= effective_zone == Zone.ARTICLE
        if container.zone != Zone.ARTICLE and (
            tag in CONTAINER_TAGS or effective_zone == Zone.ARTICLE
        ):
            kind = (
                tag,
                "" if tag == "section" else _NUMBERED_ATTRIBUTE.sub("", attributes),
            )
            container = _Container(
                kind,
                effective_zone,
                container,
                len(self.blocks),
                is_titled=container.is_titled,
            )
        is_suspect = parent.is_suspect or (
            is_exempt and is_block and tag_info.zone != Zone.ARTICLE
        )
        link = tag_info if tag_info.is_link else parent.link
        self._open.append(
            _Element(
                tag, zone, boilerplate, link, container, len(self.blocks), is_suspect
            )
        )
        self._depth[tag] = self._depth.get(tag, 0) + 1

    def _is_spared(self, tag: str, tag_info: _TagInfo, zone: Zone) -> bool:
        """Return whether to ignore a boilerplate match: a partial one in an article, or syntax highlighting in code."""
        if not tag_info.is_furniture or tag_info.is_hidden or tag in BOILERPLATE_TAGS:
            return False
        in_article = zone >= Zone.MAIN or self._open[-1].container.is_titled
        return bool(self._depth.get("pre") or self._depth.get("code")) or (
            in_article and tag_info.is_only_hinted
        )

    def _end_tag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
            self._tags.append(f"</{tag}>")
        if self._depth.get(tag):
            self._close_up_to(tag)

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if self._pieces and bool(element.furniture) != bool(self._owner.furniture):
            if element.furniture:
                return
            self._end_block()
        self._owner = element
        self._pieces.append(unescape(text))
        # A headline may link to its own article, so only count home page links, which indicate the site name.
        if element.link and (element.link.leads_home or not self._depth.get("h1")):
            self._linked += len(text.strip())

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            owner = self._owner
            is_headline = bool(self._depth.get("h1"))
            is_short = len(text) <= MAX_LABEL_CHARS
            is_menu = (
                owner.zone != Zone.ARTICLE or owner.is_suspect
            ) and self._linked > MAX_LINK_SHARE * len(text)
            is_heading = is_headline or self._open[-1].tag in _HEADING_TAGS
            if owner.furniture and not is_menu:
                self.furnished[owner.furniture].append(
                    (len(text), owner.zone, is_heading)
                )
            is_label = is_short and (
                text.lower() in ADVERT_LABELS or self._opens_furniture(text)
            )
            zone = (
                Zone.FURNITURE if owner.furniture or is_menu or is_label else owner.zone
            )
            self.blocks.append(
                (" ".join(self._tags), text, zone, is_headline, owner.is_suspect)
            )
            self.containers.append(self._open[-1].container)
            if zone != Zone.FURNITURE and not is_headline:
                self._last_told = self.containers[-1]
            if zone != Zone.FURNITURE and is_heading:
                self.has_heading = True
                self.containers[-1].is_titled = self.containers[-1].kind[:1] not in (
                    (),
                    ("body",),
                )
            self._tags = []
        self._pieces, self._linked = [], 0

    def _opens_furniture(self, text: str) -> bool:
        """Mark an element as boilerplate if it follows article text and starts with a heading like "3 comments"."""
        if (
            self._open[-1].tag not in _HEADING_TAGS
            or not self._last_told
            or not BOILERPLATE_HEADINGS.fullmatch(text)
        ):
            return False
        new_elements = list(
            takewhile(
                lambda element: element.first_block == len(self.blocks),
                reversed(self._open),
            )
        )
        if (
            len(new_elements) < 2
            or new_elements[0].zone != self._open[-len(new_elements) - 1].zone
        ):
            return False
        for element in new_elements:
            element.furniture = _Furniture(
                -1, element.tag, None, is_certain=True, shows_title=False
            )
        return True

    def _close_up_to(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            element = self._open.pop()
            closed_tag, element.container.end = element.tag, len(self.blocks)
            self._depth[closed_tag] -= 1

    def _furniture_of(
        self, tag_index: int, tag: str, tag_info: _TagInfo
    ) -> _Furniture | None:
        """Return the innermost boilerplate element for a new element: itself, an ancestor, or None."""
        parent = self._open[-1]
        ancestor = parent.furniture
        if tag_info.zone == Zone.MAIN:
            return None
        if (
            ancestor
            and ancestor.shows_title
            and tag in ("h1", "h2")
            and not tag_info.is_hidden
        ):
            return ancestor.around
        # A nested article that follows the outer article's text is a comment or a related-article teaser.
        is_comment = (
            tag == "article"
            and parent.zone == Zone.ARTICLE
            and parent.container is self._last_told
        )
        if not (tag_info.is_furniture or is_comment) or tag_index in self._wrappers:
            return ancestor
        is_certain = tag_info.is_hidden or bool(ancestor and ancestor.is_certain)
        is_article_header = (
            tag_info.is_header
            and not is_certain
            and (tag_info.names_story or parent.zone >= Zone.MAIN)
        )
        if is_article_header and (
            tag in _HEADING_TAGS or (ancestor and ancestor.shows_title)
        ):
            return ancestor
        return _Furniture(
            tag_index, tag, ancestor, is_certain, shows_title=is_article_header
        )


def _find_wrappers(parser: _BlockParser) -> frozenset[int]:
    """Return the indices of tags that are flagged as boilerplate but enclose the page's only article."""
    if parser.has_article:
        return frozenset()
    content_lengths = [
        len(text) for _, text, zone, *_ in parser.blocks if zone != Zone.FURNITURE
    ]
    has_content = parser.has_heading and len(content_lengths) > 1

    def get_article_length(boilerplate: _Furniture) -> int:
        lengths, zones, heading_flags = zip(*parser.furnished[boilerplate])
        is_marked_article = Zone.ARTICLE in zones and (
            boilerplate.tag == "form" or not has_content
        )
        is_titled = (
            any(heading_flags)
            and not all(heading_flags)
            and not has_content
            and boilerplate.tag not in _PAGE_CHROME_TAGS
        )
        return (
            sum(lengths)
            if (is_marked_article or is_titled) and not boilerplate.is_certain
            else 0
        )

    wrapper = max(parser.furnished, key=get_article_length, default=None)
    tag_indices = set()
    if wrapper and get_article_length(wrapper) > sum(content_lengths):
        while wrapper:
            tag_indices.add(wrapper.number)
            wrapper = wrapper.around
    return frozenset(tag_indices)


@lru_cache(maxsize=256)
def _classify_tag(tag: str, attribute_text: str) -> _TagInfo:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    if tag == "main" or attributes.get("role") == "main":
        return _TagInfo(Zone.MAIN)
    if tag in ("html", "body"):
        return _TagInfo()
    token_sets = _extract_name_tokens(tag, attributes)
    all_tokens = set().union(*token_sets)
    boilerplate_matches = BOILERPLATE_NAMES & all_tokens | BOILERPLATE_TAGS & {tag}
    known_token_sets = (
        tokens
        for tokens in token_sets
        if not tokens - BOILERPLATE_NAMES - LAYOUT_NAMES - ARTICLE_NAMES
    )
    is_invisible = "style" in attributes and bool(
        _INVISIBLE_STYLE.search(attributes["style"])
    )
    is_hidden = is_invisible or "hidden" in attributes or tag in _HIDDEN_TAGS
    is_link = tag == "a" and (
        "href" in attributes or attributes.keys().isdisjoint(("id", "name"))
    )
    return _TagInfo(
        (
            Zone.ARTICLE
            if tag == "article" or attributes.get("itemprop") == "articleBody"
            else Zone.UNMARKED
        ),
        is_furniture=is_hidden or bool(boilerplate_matches),
        is_only_hinted=all(map(BOILERPLATE_NAMES.isdisjoint, known_token_sets)),
        is_hidden=is_hidden,
        is_header=boilerplate_matches == {"header"},
        names_story=not ARTICLE_NAMES.isdisjoint(all_tokens),
        is_link=is_link,
        leads_home=is_link and bool(_HOME_PAGE.fullmatch(attributes.get("href", ""))),
    )


def _extract_name_tokens(tag: str, attributes: dict[str, str]) -> list[set[str]]:
    """Tokenize each class, id and role up to its first qualifier. Skip heading ids, which only repeat the text."""
    keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    names = (
        name for key in keys if key in attributes for name in attributes[key].split()
    )
    tokenized_names = (map(str.lower, _NAME_PARTS.findall(name)) for name in names)
    return [
        set(takewhile(lambda token: token not in QUALIFIERS, tokens))
        for tokens in tokenized_names
    ]
