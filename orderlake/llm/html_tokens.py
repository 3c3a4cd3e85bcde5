"""Tokenize an HTML page into tags and text runs, each with a token type that can be assigned a weight.

An element marked as boilerplate (a menu, advert, etc.) is collapsed into a single tag token and its text is
dropped. The token type also encodes context, since a `div` between two paragraphs of a text and a `div` that
ends the text need different weights.
"""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate

# HTML elements grouped by their role in a page.
INLINE_TAGS = set(
    "a abbr b bdi cite code del em font i ins kbd mark q s small span strong sub sup time u var wbr".split()
)
PROSE_TAGS = set(
    "blockquote br dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr img li ol p pre ul".split()
)
TABLE_TAGS = set("caption table tbody td tfoot th thead tr".split())
LAYOUT_TAGS = set("address center details div section summary".split()) | TABLE_TAGS
LANDMARK_TAGS = set("article body head html main".split())
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav noscript select svg template".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
IMPLICITLY_CLOSED_TAGS = set("dd dt li option p td th tr".split())
KNOWN_TAGS = INLINE_TAGS | PROSE_TAGS | LAYOUT_TAGS | LANDMARK_TAGS
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# A class, id or role made up of only these keywords marks content, overriding any boilerplate keywords.
CONTENT_NAME_PATTERN = re.compile(
    r"((article|body|content|entry|main|post|story)[-_]?){2,}|article|main"
)
MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?
    |<(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
    |<(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Matched right after an opening tag to detect a link list, a single-paragraph div, or a table with headers.
LINK_LIST_PATTERN = re.compile(
    r"(?i)(?:(?:[\s|·•»/-]|</?li\b[^<>]*>)*+<a\b[^<>]*>[^<]*</a>)++(?:\s|</li>)*+</(?:div|ol|ul)"
)
SINGLE_PARAGRAPH_PATTERN = re.compile(
    rf"(?i)(?:[^<]++|</?(?:{'|'.join(sorted(INLINE_TAGS))})\b)*+</div"
)
DATA_TABLE_PATTERN = re.compile(
    r"(?i)(?:\s|<(?:tbody|tr)\b[^<>]*+>)*+<(?:caption|thead|th)\b"
)

WORDS, LINK_WORDS, SIDE_WORDS, INSET, OTHER, AMID = (
    "#words",
    "#link-words",
    "#side-words",
    "#furniture",
    "#other",
    "~",
)
BOUNDARY_TAGS = {side + name for name in LANDMARK_TAGS for side in ("", "/")}
BREAK_TAGS = {side + name for name in LAYOUT_TAGS | {OTHER} for side in ("", "/")} | {
    INSET
}
TEXT_TAGS = {side + name for name in INLINE_TAGS | PROSE_TAGS for side in ("", "/")}

Token = tuple[str, int, str, int]


def tokenize(page: str) -> list[Token]:
    """Return the type, position, text and word count of each tag and text run outside boilerplate.

    Tags within continuous text get the `AMID` prefix, and the remaining layout tags split the page into segments.
    If a segment is marked as the article, by a headline or as the only article element, text in unmarked segments
    gets the type `SIDE_WORDS`.
    """
    scanned = list(_scan_tokens(page))
    segments, follows_headline, article_depth = [[]], False, 0
    for (token, _), in_flow in zip(scanned, _count_spanning_flows(scanned)):
        kind, _, text, n_words = token
        follows_headline = kind == "/h1" or (
            follows_headline and not n_words and not kind.startswith("/")
        )
        article_depth -= kind == "/article" and article_depth > 0
        is_within_text = (
            (in_flow or follows_headline or article_depth)
            and not text
            and kind not in BOUNDARY_TAGS
        )
        if (kind in BOUNDARY_TAGS or kind in BREAK_TAGS) and not (
            is_within_text or article_depth
        ):
            segments.append([])
        segments[-1].append((AMID + kind, *token[1:]) if is_within_text else token)
        article_depth += kind == "article"

    has_one_article = sum(segment[0][0] == "article" for segment in segments[1:]) == 1
    article_flags = [
        _is_marked_as_article(segment, has_one_article) for segment in segments
    ]
    segments = (
        [
            segment if is_article else map(_to_side_token, segment)
            for segment, is_article in zip(segments, article_flags)
        ]
        if any(article_flags)
        else segments
    )
    return [token for segment in segments for token in segment]


def _is_marked_as_article(segment: Sequence[Token], has_one_article: bool) -> bool:
    article_started = False
    for kind, _, _, n_words in segment:
        if article_started and n_words:
            return True
        article_started |= kind == AMID + "/h1" or (
            kind == "article" and has_one_article
        )
    return False


def _to_side_token(token: Token) -> Token:
    kind, position, text, n_words = token
    return SIDE_WORDS if text else kind.removeprefix(AMID), position, text, n_words


def _count_spanning_flows(scanned: Sequence[tuple[Token, Hashable]]) -> Iterator[int]:
    """Count the text flows spanning each token. A flow counts only if it holds at least half the words in its span."""
    word_offsets = [0, *accumulate(n_words for (*_, n_words), _ in scanned)]
    indices_by_flow = defaultdict(list)
    for i, ((*_, n_words), flow_key) in enumerate(scanned):
        if n_words:
            indices_by_flow[flow_key].append(i)
    deltas = [0] * len(scanned)
    for indices in indices_by_flow.values():
        first, last = indices[0], indices[-1]
        if (
            2 * sum(word_offsets[i + 1] - word_offsets[i] for i in indices)
            >= word_offsets[last + 1] - word_offsets[first]
        ):
            deltas[first] += 1
            deltas[last] -= 1
    return accumulate(deltas)


def _scan_tokens(page: str) -> Iterator[tuple[Token, Hashable]]:
    """Yield tokens with their base types. Text runs carry a flow key shared by all paragraphs in a container."""
    stack = []
    open_counts = Counter()
    boilerplate_depth = None
    position = 0
    in_data_table = False
    for tag in (*MARKUP_PATTERN.finditer(page), None):
        innermost, container, flow_key = stack[-1] if stack else (None, None, None)
        text = page[position : tag.start() if tag else None]
        if (
            text
            and boilerplate_depth is None
            and (text := html.unescape(re.sub(r"&#0*[1-9]\d{8,};?", "�", text)))
        ):
            yield (
                LINK_WORDS if open_counts["a"] else WORDS,
                position,
                text,
                len(text.split()),
            ), flow_key
        position = tag and tag.end()
        if not tag or not tag["name"]:
            continue
        name = tag["name"].lower()
        kind = tag["closing"] + (name if name in KNOWN_TAGS else OTHER)
        if name == "table":
            in_data_table = not tag["closing"] and DATA_TABLE_PATTERN.match(
                page, position
            )
        if open_counts[name] and (
            tag["closing"] or (name in IMPLICITLY_CLOSED_TAGS and innermost == name)
        ):
            while (closed_name := stack.pop()[0]) != name:
                open_counts[closed_name] -= 1
            open_counts[name] -= 1
            if boilerplate_depth is not None and len(stack) <= boilerplate_depth:
                is_boilerplate_end_tag = (
                    tag["closing"] and len(stack) == boilerplate_depth
                )
                boilerplate_depth = None
                if is_boilerplate_end_tag:
                    continue
        if (
            not tag["closing"]
            and name not in VOID
            and not (name == "svg" and tag["attributes"].endswith("/"))
        ):
            if name == "main":
                boilerplate_depth = None
            elif boilerplate_depth is None and _is_boilerplate(name, tag):
                boilerplate_depth = len(stack)
                yield (INSET, tag.start(), "", 0), None
            if (
                name not in INLINE_TAGS
                and name not in PROSE_TAGS
                and not (in_data_table and name in TABLE_TAGS)
            ):
                container, flow_key = tag.start(), _get_flow_key(name, tag, container)
            stack.append((name, container, flow_key))
            open_counts[name] += 1
        if boilerplate_depth is None:
            yield (kind, tag.start(), "", 0), None


def _get_flow_key(name: str, tag: re.Match, parent: int | None) -> Hashable:
    """Return the key that groups a container's text into a flow.

    Sibling sections or divs with the same class (or attributes, if they have no class) share a key. A div without
    attributes shares one only if it is a single paragraph.
    """
    signature = _parse_attributes(tag).get("class") or tag["attributes"].strip()
    if name == "section" or (
        name == "div"
        and (signature or SINGLE_PARAGRAPH_PATTERN.match(tag.string, tag.end()))
    ):
        return parent, name, signature
    return tag.start()


def _is_boilerplate(name: str, tag: re.Match) -> bool:
    if name in BOILERPLATE_TAGS or (
        name in ("div", "ol", "ul") and LINK_LIST_PATTERN.match(tag.string, tag.end())
    ):
        return True
    if not tag["attributes"] or name in ("html", "body"):
        return False
    attributes = _parse_attributes(tag)
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split()
    element_labels = " ".join(
        label
        for label in labels
        if not re.search(r"\b(category|has|no|tag|with)[-_]", label)
    )
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    has_boilerplate_name = not BOILERPLATE_NAMES.isdisjoint(
        re.findall("[a-z]+", element_labels)
    )
    return is_hidden or (
        has_boilerplate_name and not any(map(CONTENT_NAME_PATTERN.fullmatch, labels))
    )


def _parse_attributes(tag: re.Match) -> dict[str, str]:
    return {
        key: value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(tag["attributes"].lower())
    }
