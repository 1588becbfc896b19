"""Signatures of licences and copyright notices, as regular expressions over plain words.

Texts are matched as lower-case words with one space between them, so `CC-BY 4.0` reads
`cc by 4 0`. Each rule runs only on texts that hold one of its keywords.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    keywords: str
    pattern: str
    label: str
    priority: int
    weight: float


#: Phrases that always count, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_V2, _V3 = "(?: (?:version |v ?)?2(?: 0)?| v2)", "(?: (?:version |v ?)?3(?: 0)?| v3)"
_CC = "(?:cc|creative commons(?: licen[sc]e)?)"

#: label: (keywords, names of the licence)
NAMES = {
    "afl": ("academic free", "academic free"),
    "agpl-3.0": ("affero", f"(?:gnu )?affero (?:general public|gpl)(?: licen[sc]e)?{_V3}?"),
    "apache-1.1": ("apache", "apache(?: software)?(?: licen[sc]e)?(?: version)? 1 1"),
    "apache-2.0": ("apache", f"apache(?: software)?(?: licen[sc]e)?{_V2}?"),
    "artistic": ("artistic", f"(?:perl )?artistic{_V2}?"),
    "beerware": ("beer", "beer ?ware"),
    "boost": ("boost", "boost(?: software)?"),
    "bsd": ("bsd", "(?:new |revised |simplified |modified )?bsd(?: style)?"),
    "bsd-2-clause": ("bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|freebsd)"),
    "bsd-3-clause": ("bsd", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)"),
    "cc-by": ("cc by|cc attribution|creative commons", f"{_CC} (?:by|attribution)(?: [1-4] 0)?(?: international| unported)?"),
    "cc-by-nc": ("cc by|cc attribution|creative commons", f"{_CC} (?:by nc|attribution non ?commercial)(?: [1-4] 0)?"),
    "cc-by-nc-nd": ("cc by|cc attribution|creative commons", f"{_CC} (?:by nc nd|attribution non ?commercial no ?deriv[a-z]*)(?: [1-4] 0)?"),
    "cc-by-nc-sa": ("cc by|cc attribution|creative commons", f"{_CC} (?:by nc sa|attribution non ?commercial share ?alike)(?: [1-4] 0)?"),
    "cc-by-nd": ("cc by|cc attribution|creative commons", f"{_CC} (?:by nd|attribution no ?deriv[a-z]*)(?: [1-4] 0)?"),
    "cc-by-sa": ("cc by|cc attribution|creative commons", f"{_CC} (?:by sa|attribution share ?alike)(?: [1-4] 0)?"),
    "cc0": ("cc0|cc zero|commons zero", "(?:cc0|cc zero|creative commons zero)(?: 1 0)?(?: universal)?"),
    "cddl": ("common development", "common development and distribution"),
    "cecill": ("cecill", "cecill(?: [abc])?"),
    "cpl": ("common public", "common public"),
    "ecl-2.0": ("educational community", f"educational community{_V2}?"),
    "epl": ("eclipse", f"eclipse (?:public|distribution)(?: licen[sc]e)?{_V2}?"),
    "eupl": ("european union", "european union public"),
    "gfdl": ("free documentation", "(?:gnu )?free documentation"),
    "gpl": ("gpl", "(?:gnu )?gpl"),
    "gpl-2.0": ("gpl|general public", f"(?:gnu )?(?:gpl|general public licen[sc]e){_V2}"),
    "gpl-3.0": ("gpl|general public", f"(?:gnu )?(?:gpl|general public licen[sc]e){_V3}"),
    "isc": ("isc", "isc"),
    "lgpl": ("lgpl|lesser general|library general", "(?:gnu )?(?:lgpl|(?:lesser|library) general public(?: licen[sc]e)?)(?: (?:version |v ?)?[23](?: [01])?)?"),
    "lppl": ("latex", "latex project public"),
    "mit": ("mit|expat", "(?:mit|expat|mit x11)"),
    "mpl": ("mozilla", "mozilla public(?: licen[sc]e)?(?: (?:version |v ?)?[12](?: [01])?)?"),
    "ms-pl": ("microsoft", "microsoft (?:public|reciprocal|limited public)"),
    "ncsa": ("ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    "odbl": ("open data", "open data commons (?:open database|odbl)"),
    "odc-by": ("open data", "open data commons attribution"),
    "ofl": ("open font", "(?:sil )?open font"),
    "openssl": ("openssl", "openssl"),
    "osl": ("open software", f"open software{_V3}?"),
    "php": ("php", "php(?: 3 01)?"),
    "postgresql": ("postgresql", "postgresql"),
    "psf": ("python", "(?:python software foundation|python)"),
    "ruby": ("ruby", "ruby"),
    "unlicense": ("unlicense", "unlicense"),
    "upl": ("universal permissive", "universal permissive"),
    "vim": ("vim", "vim"),
    "w3c": ("w3c", "w3c(?: software)?"),
    "wtfpl": ("wtfpl", "wtfpl"),
    "zlib": ("zlib|libpng", "(?:zlib|libpng|zlib libpng)"),
    "zpl": ("zope", f"zope public{_V2}?"),
}

#: (wording around a name, priority, weight). A clear grant outranks a bare mention.
WORDINGS = (
    ("(?:dual |multi )?licen[sc]ed under (?:the )?(?:terms (?:of|and conditions of) )?(?:the |a )?{name}(?: licen[sc]es?)?", 30, 0.95),
    ("(?:released|distributed|available|published|provided|shared|covered|redistribute it) (?:under|by) (?:the )?(?:terms (?:of|and conditions of) )?(?:the |a )?{name}(?: licen[sc]es?)?", 30, 0.9),
    ("spdx licen[sc]e identifier {name}(?: only| or later)?", 40, 1.0),
    ("licen[sc]e (?:is )?(?:the )?{name}", 15, 0.7),
    ("{name} (?:public )?licen[sc]es?", 20, 0.8),
)

#: Sentences of licence texts and notices that name no licence.
NOTICES = (
    LicenseRule("permission is hereby", "permission is hereby granted free of charge to any person obtaining a copy", "mit", 35, 0.95),
    LicenseRule("redistribution and use", "redistribution and use in source and binary forms", "bsd", 35, 0.95),
    LicenseRule("permission to use copy", "permission to use copy modify and (?:or )?distribute this software", "isc", 35, 0.9),
    LicenseRule("public domain", "(?:released|placed|dedicated|is|are) (?:in ?to|in|to) the public domain", "public-domain", 30, 0.9),
    LicenseRule("free software", "this program is free software", "gpl", 25, 0.8),
    LicenseRule("creative commons", "(?:under|with) a creative commons licen[sc]e", "creative-commons", 10, 0.7),
    LicenseRule("copyright", "copyright (?:c )?(?:by )?(?:19|20)[0-9][0-9]", "copyright", 10, 0.6),
    LicenseRule("copyright", "copyright(?:ed)? (?:c )?(?:by|material|notice|holders?|owners?)", "copyright", 10, 0.5),
    LicenseRule("permission", "(?:reproduced|copied|distributed|republished) without (?:prior |written )*permission", "reserved", 20, 0.7),
    LicenseRule("rights reserved", "(?:some|no) rights reserved", "some-rights-reserved", 20, 0.6),
    LicenseRule("proprietary", "proprietary and confidential", "proprietary", 20, 0.8),
    LicenseRule("warranty", "without warranty of any kind", "warranty-disclaimer", 10, 0.5),
)

RULES = (
    *(LicenseRule(keywords, wording.format(name=name), label, priority, weight) for label, (keywords, name) in NAMES.items() for wording, priority, weight in WORDINGS),
    *NOTICES,
)
