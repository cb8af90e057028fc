"""Parse an HTML page into scored containers and extract their text by path."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import attrgetter, itemgetter

# Standard HTML tags, grouped by their role in parsing and scoring.
CONTAINER_TAGS = frozenset("article center div form main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
        "header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
DOCUMENT_TAGS = frozenset("body head html".split())
NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer header menu nav object select svg template "
    "video".split()
)
LINK_LIST_TAGS = frozenset("div dl ol section table ul".split())
# Start tags that implicitly close an open sibling, unless one of the listed parents is in between.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
}

# Keywords in class, id and role attributes that indicate boilerplate or main content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog foot footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Classes with these prefixes describe the page or its topic, not the element.
MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

# Fraction of a container's text weight that propagates to its parent.
DECAY = 0.7
MIN_MENU_LINKS = 3
MIN_MENU_LINK_SHARE = 0.8
MAX_PATH_CHARS = 512

MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|style|itemprop", re.IGNORECASE)
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
GENERATED_ID = re.compile(r"(?<=[-_])(?=[a-z]*+\d)[a-z\d]++|\d+")
# Numeric character references with leading zeros, and those too long to be a valid code point.
PADDED_REFERENCE = re.compile(r"&#0+(?=\d)")
OVERSIZED_REFERENCE = re.compile(r"&#\d{8,};?")


@dataclass(frozen=True, slots=True)
class ElementTraits:
    """Element properties derived from the start tag and its attributes."""

    step: str
    is_hidden: bool = False
    sounds_like_furniture: bool = False
    sounds_like_content: bool = False
    is_header: bool = False


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    traits: ElementTraits
    parent: "Element | None" = None
    path: str = ""
    # Parent of the enclosing article header, if this element is inside one.
    headed: "Element | None" = None
    in_article: bool = False
    holds_headline: bool = False
    has_own_headline: bool = False
    is_furniture: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    weight: float = 0.0

    @property
    def bonus(self) -> float:
        """Score multiplier, above 1 if the tag, attributes or headline suggest an article."""
        markup_bonus = (
            2.0
            if self.tag == "article"
            else 1.25 if self.traits.sounds_like_content else 1.0
        )
        return markup_bonus * (2.0 if self.has_own_headline else 1.0)

    @property
    def score(self) -> float:
        """Length of the element's non-link text, decayed by depth and multiplied by ``bonus``."""
        return self.weight * self.bonus


class Page:
    """Lenient HTML parser that accepts any text, including missing or unmatched end tags."""

    def __init__(self, source: str):
        self._elements = [Element("body", ElementTraits("body"), path="body")]
        self._open = self._elements[:]
        self._open_tags = Counter()
        self._runs: list[tuple[int, Element, str]] = []
        self._block = 0
        self._parse(source)
        self._weigh()
        self._containers = sorted(
            self._candidates(), key=attrgetter("score"), reverse=True
        )

    def paths(self) -> list[str]:
        """Return the normalized paths of containers with body text, highest score first."""
        return list(dict.fromkeys(container.path for container in self._containers))

    def places(self) -> list[str]:
        """Return the normalized paths of all containers in document order, including empty ones."""
        return list(dict.fromkeys(element.path for element in self._elements))

    def stand_in(self, has_consensus_path: bool) -> str | None:
        """Return a fallback path, if any, for a page with no body text at a consensus path.

        If a consensus path is present but empty, only article-like containers are eligible.
        """
        eligible = (
            candidate
            for candidate in self._containers
            if candidate.bonus > 1 or not has_consensus_path
        )
        return next((container.path for container in eligible), None)

    def blocks(self, path: str) -> list[str]:
        """Return non-boilerplate text blocks from all containers at ``path``, in document order."""
        included = set()
        for element in self._elements:
            if (
                element.path == path or element.parent in included
            ) and not element.is_furniture:
                included.add(element)
        blocks = groupby(
            (run for run in self._runs if run[1] in included), itemgetter(0)
        )
        texts = (
            "".join(_unescape_html(text) for *_, text in runs) for _, runs in blocks
        )
        return [" ".join(words) for words in map(str.split, texts) if words]

    def _parse(self, source: str) -> None:
        position = 0
        while markup := MARKUP.search(source, position):
            if markup.start() > position:
                self._add_text(source[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in DOCUMENT_TAGS:
                continue
            if tag in BLOCK_TAGS or tag == "br":
                self._block += 1
            if is_end_tag:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = RAW_TEXT_END[tag].search(source, position).start()
            elif tag not in VOID_TAGS and (
                tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
            ):
                self._start(tag, attributes)
        self._add_text(source[position:])

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        num_chars = len(text.strip())
        self._runs.append((self._block, element, text))
        element.chars += num_chars
        if self._open_tags["a"]:
            element.link_chars += num_chars
        else:
            element.weight += num_chars

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag == "a":
            self._close("a" if tag == "a" else "p")
        if tag in IMPLIED_END_TAGS:
            self._close_sibling(*IMPLIED_END_TAGS[tag])
        traits = _parse_traits(
            tag, attributes if RELEVANT_ATTRIBUTE.search(attributes) else ""
        )
        parent = self._open[-1]
        if tag in HEADING_TAGS and parent.headed:
            parent = parent.headed
        element = Element(
            tag, traits, parent, parent.path, parent.headed, parent.in_article
        )
        if tag in CONTAINER_TAGS:
            element.path = f"{parent.path}/{traits.step}"[-MAX_PATH_CHARS:]
            element.in_article |= (
                tag in ("article", "main") or traits.sounds_like_content
            )
        if traits.is_header and parent.in_article:
            element.headed = parent.headed or parent
        element.links = int(tag == "a")
        element.is_furniture = (
            traits.sounds_like_furniture and not self._open_tags["pre"]
        )
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def _close_sibling(self, sibling_tags: set[str], parent_tags: set[str]) -> None:
        if any(self._open_tags[tag] for tag in sibling_tags):
            tags = (element.tag for element in reversed(self._open))
            nearest_tag = next(
                tag for tag in tags if tag in sibling_tags or tag in parent_tags
            )
            if nearest_tag in sibling_tags:
                self._close(nearest_tag)

    def _weigh(self) -> None:
        """Flag boilerplate and aggregate text statistics for the remaining elements, bottom-up."""
        for element in reversed(self._elements[1:]):
            parent, tag = element.parent, element.tag
            element.holds_headline |= tag in ("h1", "main")
            element.is_furniture = _is_boilerplate(element)
            if element.is_furniture:
                continue
            is_container = tag in CONTAINER_TAGS
            parent.holds_headline |= element.holds_headline
            parent.has_own_headline |= (
                tag == "h1" or element.has_own_headline and not is_container
            )
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.weight += element.weight * (DECAY if is_container else 1.0)

    def _candidates(self) -> list[Element]:
        for element in self._elements[1:]:
            element.is_furniture |= element.parent.is_furniture
        return [
            element
            for element in self._elements
            if element.weight
            and not element.is_furniture
            and (element.tag in CONTAINER_TAGS or element.parent is None)
        ]


def _is_boilerplate(element: Element) -> bool:
    """Detect boilerplate. Headline wrappers are exempt from the keyword and link-density checks."""
    traits = element.traits
    if element.tag in NON_CONTENT_TAGS or traits.is_hidden:
        return True
    is_menu = (
        element.tag in LINK_LIST_TAGS
        and element.links >= MIN_MENU_LINKS
        and element.link_chars > MIN_MENU_LINK_SHARE * element.chars
    )
    is_exempt = element.holds_headline and not (
        traits.is_header and element.tag != "h1"
    )
    return (element.is_furniture or is_menu) and not is_exempt


@lru_cache(maxsize=4096)
def _parse_traits(tag: str, attributes: str) -> ElementTraits:
    values = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if not name.startswith(MODIFIER_PREFIXES)
    ]
    # Ignore heading IDs, which usually just repeat the heading text.
    names = classes + ([] if tag in HEADING_TAGS else values.get("id", "").split())
    attribute_text = " ".join(
        [*names, values.get("role", ""), values.get("itemprop", "")]
    )
    words = {word.lower() for word in NAME_WORD.findall(attribute_text)}
    if tag in HEADING_TAGS:
        words.discard("header")
    return ElementTraits(
        step=".".join(
            [tag, *sorted({GENERATED_ID.sub("#", name.lower()) for name in names})]
        ),
        is_hidden="hidden" in values
        or bool(HIDDEN_STYLE.search(values.get("style", ""))),
        sounds_like_furniture=tag == "form" or not words.isdisjoint(BOILERPLATE_WORDS),
        sounds_like_content=tag == "main" or not words.isdisjoint(CONTENT_WORDS),
        is_header=tag == "header" or "header" in words,
    )


def _unescape_html(text: str) -> str:
    if "&#" in text:
        text = OVERSIZED_REFERENCE.sub("�", PADDED_REFERENCE.sub("&#", text))
    return html.unescape(text)
