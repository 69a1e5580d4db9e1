"""Find the tags, ARIA roles and keywords that mark an HTML element as boilerplate."""

import re
from collections.abc import Mapping
from functools import lru_cache

Attributes = Mapping[str, str | None]

# Tags, ARIA roles and name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle adslot advert advertisement advertising adverts sponsored".split()
)
SIDEBAR_KEYWORDS = frozenset({"side", "sidebar"})
_OTHER_KEYWORDS = frozenset(
    "banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright "
    "disclaimer disqus foot footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply share "
    "sharing signup social sponsor subscribe toolbar topbar widget".split()
)
_BOILERPLATE_KEYWORDS = AD_KEYWORDS | SIDEBAR_KEYWORDS | _OTHER_KEYWORDS
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as "has-sidebar" and "tag-social" describe layout or topic, not the element's role.
_MODIFIER_PATTERN = re.compile(
    r"\b(?:has|no|with|without)[-_]\S*|(?<!\S)(?:category|tag|topic)-\S*"
)
# Maximum words in an aria-label. Longer labels are titles, which may contain any keyword.
_LABEL_WORDS = 2


def find_boilerplate_markers(tag: str, attributes: Attributes) -> frozenset[str]:
    """Return the boilerplate markers in an element's tag, role, class, id, itemprop or label."""
    tag_markers = (
        _BOILERPLATE_TAGS & {tag}
        if "-" not in tag
        else _extract_boilerplate_keywords(tag)
    )
    if not attributes:
        return tag_markers
    label = attributes.get("aria-label") or ""
    names = [attributes.get(name) for name in ("class", "id", "itemprop")]
    names += [label] if len(label.split()) <= _LABEL_WORDS else []
    return tag_markers.union(
        _BOILERPLATE_ROLES & {attributes.get("role")},
        *map(_extract_boilerplate_keywords, filter(None, names))
    )


@lru_cache(maxsize=1024)
def _extract_boilerplate_keywords(name: str) -> frozenset[str]:
    return _BOILERPLATE_KEYWORDS & {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", name))
    }
