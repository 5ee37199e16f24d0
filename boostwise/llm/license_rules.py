"""Signature rules of software, data and content licences.

Each line is ``label: pattern``. A pattern is a regular expression over the
words of a text in lower case, joined by single spaces, and begins with a
literal word that finds its candidates. Rules stand in order of priority: of
two that match the same words, the earlier counts. The sections give the
strength of the evidence. ``N`` stands for a version number such as ``2 0``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: Every rule has one of these in what it matches; a text without any is not searched.
KEYWORDS = ("licen", "gpl", "copyright", "public domain", "warrant", "redistribut", "creative commons", "spdx",
            "permission", "cc0", "cc by", "bsd", "mozilla", "rights reserved", "copyleft", "wtfpl",
            "creativecommons", "eclipse org", "sil org", "contributors may be used", "advertising materials")

TERMS = r"""
mit: permission is hereby granted free of charge to any person obtaining a copy of this software
mit-0: permission is hereby granted free of charge to any person obtaining a copy of this work without restriction
isc: permission to use copy modify and or distribute this software for any purpose with or without fee
0bsd: permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted
ntp: permission to use copy modify and distribute this software and its documentation for any purpose
hpnd: permission to use copy modify distribute and sell this software and its documentation
x11: permission to use copy modify distribute and sell this software is hereby granted
postgresql: permission to use copy modify and distribute this software and its documentation for any purpose without fee
curl: permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided
ofl: permission is hereby granted free of charge to any person obtaining a copy of the font software
boost: permission is hereby granted free of charge to any person or organization obtaining a copy
unicode: permission is hereby granted free of charge to any person obtaining a copy of (?:the )?unicode data files
gfdl: permission is granted to copy distribute and or modify this document
zlib: permission is granted to anyone to use this software for any purpose including commercial applications
bzip2: redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer the origin
bsd: redistribution and use in source and binary forms with or without modification are permitted
bsd: redistributions of source code must retain the above copyright notice
bsd: redistributions in binary form must reproduce the above copyright notice
bsd-3-clause: neither the names? of .{1,60} nor the names of its contributors may be used
bsd-4-clause: all advertising materials mentioning features or use of this software must display
apache: unless required by applicable law or agreed to in writing software distributed under the licen[sc]e
apache: licensed to the apache software foundation
gpl: everyone is permitted to copy and distribute verbatim copies of this licen[sc]e document
gpl: redistribute it and or modify it under the terms of the gnu general public licen[sc]e
lgpl: redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[sc]e
agpl: redistribute it and or modify it under the terms of the gnu affero general public licen[sc]e
mpl: this source code form is subject to the terms of the mozilla public licen[sc]e
epl: accompanying materials are made available under the terms of the eclipse public licen[sc]e
unlicense: this is free and unencumbered software released into the public domain
wtfpl: everyone is permitted to copy and distribute verbatim or modified copies of this licen[sc]e document
cc0: waives all copyright and related or neighboring rights
public-domain: dedicated (?:this work )?to the public domain
no-warranty: provided as is without warranty of any kind
no-warranty: distributed in the hope that it will be useful but without any warranty
"""

IDENTIFIERS = r"""
agpl: spdx licen[sc]e identifier agpl N
lgpl: spdx licen[sc]e identifier lgpl N
gpl: spdx licen[sc]e identifier gpl N
apache: spdx licen[sc]e identifier apache N
mit-0: spdx licen[sc]e identifier mit 0
mit: spdx licen[sc]e identifier mit
bsd-2-clause: spdx licen[sc]e identifier bsd 2 clause
bsd-3-clause: spdx licen[sc]e identifier bsd 3 clause
0bsd: spdx licen[sc]e identifier 0bsd
isc: spdx licen[sc]e identifier isc
mpl: spdx licen[sc]e identifier mpl N
epl: spdx licen[sc]e identifier epl N
cddl: spdx licen[sc]e identifier cddl N
eupl: spdx licen[sc]e identifier eupl N
zlib: spdx licen[sc]e identifier zlib
boost: spdx licen[sc]e identifier bsl N
unlicense: spdx licen[sc]e identifier unlicense
cc0: spdx licen[sc]e identifier cc0 N
ofl: spdx licen[sc]e identifier ofl N
artistic: spdx licen[sc]e identifier artistic N
python: spdx licen[sc]e identifier psf N
wtfpl: spdx licen[sc]e identifier wtfpl
cc-by-nc-nd: spdx licen[sc]e identifier cc by nc nd N
cc-by-nc-sa: spdx licen[sc]e identifier cc by nc sa N
cc-by-nc: spdx licen[sc]e identifier cc by nc N
cc-by-nd: spdx licen[sc]e identifier cc by nd N
cc-by-sa: spdx licen[sc]e identifier cc by sa N
cc-by: spdx licen[sc]e identifier cc by N
other: spdx licen[sc]e identifier \w+
cc-by-nc-nd: creativecommons org licenses by nc nd(?: N)?
cc-by-nc-sa: creativecommons org licenses by nc sa(?: N)?
cc-by-nc: creativecommons org licenses by nc(?: N)?
cc-by-nd: creativecommons org licenses by nd(?: N)?
cc-by-sa: creativecommons org licenses by sa(?: N)?
cc-by: creativecommons org licenses by(?: N)?
cc0: creativecommons org publicdomain zero(?: N)?
apache: apache org licenses license N
apache: apache org licenses
agpl: gnu org licenses agpl(?: N)?
lgpl: gnu org licenses lgpl(?: N)?
gfdl: gnu org licenses fdl(?: N)?
gpl: gnu org licenses gpl(?: N)?
mit: opensource org licenses mit(?: license)?
bsd: opensource org licenses bsd(?: licen[sc]e)?
other: opensource org licenses \w+
mpl: mozilla org mpl(?: N)?
epl: eclipse org legal epl(?: v)?\w*
unlicense: unlicense org
ofl: scripts sil org ofl
odbl: opendatacommons org licenses odbl(?: N)?
odc-by: opendatacommons org licenses by(?: N)?
pddl: opendatacommons org licenses pddl(?: N)?
"""

NAMES = r"""
agpl: gnu affero general public licen[sc]e(?: (?:version |v)?N)?(?: or (?:any )?later(?: version)?)?
lgpl: gnu (?:lesser|library) general public licen[sc]e(?: (?:version |v)?N)?(?: or (?:any )?later(?: version)?)?
gfdl: gnu free documentation licen[sc]e(?: (?:version |v)?N)?
gpl: gnu general public licen[sc]e(?: (?:version |v)?N)?(?: or (?:any )?later(?: version)?)?
gpl: gnu public licen[sc]e(?: (?:version |v)?N)?
gpl: gnu gpl(?: (?:version |v)?N)?
lgpl: gnu lgpl(?: (?:version |v)?N)?
agpl: gnu agpl(?: (?:version |v)?N)?
agpl: affero general public licen[sc]e(?: (?:version |v)?N)?
lgpl: lesser general public licen[sc]e(?: (?:version |v)?N)?
lgpl: library general public licen[sc]e(?: (?:version |v)?N)?
gpl: general public licen[sc]e(?: (?:version |v)?N)?
apache: apache software licen[sc]e(?: (?:version |v)?N)?
apache: apache licen[sc]e(?: (?:version |v)?N)?
apache: apache N licen[sc]e
mit: mit expat licen[sc]e
mit: mit x11 licen[sc]e
mit: mit style licen[sc]e
mit: mit licen[sc]ed?
mit: expat licen[sc]e
x11: x11 licen[sc]e
bsd-2-clause: simplified bsd licen[sc]e
bsd-2-clause: freebsd licen[sc]e
bsd-2-clause: bsd (?:2|two) clause(?: licen[sc]e)?
bsd-3-clause: new bsd licen[sc]e
bsd-3-clause: revised bsd licen[sc]e
bsd-3-clause: modified bsd licen[sc]e
bsd-3-clause: bsd (?:3|three) clause(?: licen[sc]e)?
bsd-4-clause: original bsd licen[sc]e
bsd-4-clause: bsd (?:4|four) clause(?: licen[sc]e)?
0bsd: zero clause bsd(?: licen[sc]e)?
0bsd: 0bsd licen[sc]e
bsd: berkeley software distribution licen[sc]e
bsd: bsd style licen[sc]e
bsd: bsd licen[sc]ed?
isc: isc licen[sc]e
mpl: mozilla public licen[sc]e(?: (?:version |v)?N)?
epl: eclipse public licen[sc]e(?: (?:version |v)?N)?
edl: eclipse distribution licen[sc]e(?: (?:version |v)?N)?
cpl: common public licen[sc]e(?: (?:version |v)?N)?
cpal: common public attribution licen[sc]e(?: (?:version |v)?N)?
ipl: ibm public licen[sc]e(?: (?:version |v)?N)?
cddl: common development and distribution licen[sc]e(?: (?:version |v)?N)?
eupl: european union public licen[sc]e(?: (?:version |v)?N)?
osl: open software licen[sc]e(?: (?:version |v)?N)?
afl: academic free licen[sc]e(?: (?:version |v)?N)?
artistic: artistic licen[sc]e(?: (?:version |v)?N)?
artistic: perl artistic licen[sc]e
python: python software foundation licen[sc]e(?: (?:version |v)?N)?
python: psf licen[sc]e
php: php licen[sc]e(?: (?:version |v)?N)?
ruby: ruby licen[sc]e
zope: zope public licen[sc]e(?: (?:version |v)?N)?
zlib: zlib libpng licen[sc]e
zlib: zlib licen[sc]e
boost: boost software licen[sc]e(?: (?:version |v)?N)?
openssl: openssl licen[sc]e
openldap: openldap public licen[sc]e(?: (?:version |v)?N)?
w3c: w3c software(?: notice)?(?: and)? licen[sc]e
ms-pl: microsoft public licen[sc]e
ms-rl: microsoft reciprocal licen[sc]e
apsl: apple public source licen[sc]e(?: (?:version |v)?N)?
npl: netscape public licen[sc]e(?: (?:version |v)?N)?
spl: sun public licen[sc]e(?: (?:version |v)?N)?
qpl: q public licen[sc]e(?: (?:version |v)?N)?
lppl: latex project public licen[sc]e(?: (?:version |v)?N)?
ofl: sil open font licen[sc]e(?: (?:version |v)?N)?
ofl: open font licen[sc]e(?: (?:version |v)?N)?
ecl: educational community licen[sc]e(?: (?:version |v)?N)?
ncsa: university of illinois ncsa open source licen[sc]e
ncsa: ncsa open source licen[sc]e
postgresql: postgresql licen[sc]e
upl: universal permissive licen[sc]e(?: (?:version |v)?N)?
sspl: server side public licen[sc]e(?: (?:version |v)?N)?
busl: business source licen[sc]e(?: (?:version |v)?N)?
elastic: elastic licen[sc]e(?: (?:version |v)?N)?
cecill: cecill(?: [bc])? licen[sc]e
mulan: mulan permissive software licen[sc]e(?: (?:version |v)?N)?
vim: vim licen[sc]e
beerware: beerware licen[sc]e
json: json licen[sc]e
wtfpl: do what the fuck you want to public licen[sc]e
wtfpl: wtfpl(?: N)?
unlicense: unlicense licen[sc]e
odbl: open database licen[sc]e(?: (?:version |v)?N)?
odc-by: open data commons attribution licen[sc]e(?: (?:version |v)?N)?
odbl: open data commons open database licen[sc]e(?: (?:version |v)?N)?
pddl: open data commons public domain dedication(?: and licen[sc]e)?
ogl: open government licen[sc]e(?: (?:version |v)?N)?
cdla: community data licen[sc]e agreement
free-art: free art licen[sc]e(?: N)?
openrail: openrail(?: m)? licen[sc]e
llama: llama(?: \d)* community licen[sc]e(?: agreement)?
cc-by-nc-nd: creative commons attribution noncommercial no ?derivatives(?: N)?
cc-by-nc-nd: creative commons attribution non ?commercial no ?deriv\w*(?: N)?
cc-by-nc-sa: creative commons attribution non ?commercial share ?alike(?: N)?
cc-by-nc: creative commons attribution non ?commercial(?: N)?
cc-by-nd: creative commons attribution no ?deriv\w*(?: N)?
cc-by-sa: creative commons attribution share ?alike(?: N)?
cc-by: creative commons attribution(?: N)?
cc0: creative commons zero(?: N)?
cc: creative commons licen[sc]e
cc0: cc0(?: N)?
cc-by-nc-nd: cc by nc nd(?: N)?
cc-by-nc-sa: cc by nc sa(?: N)?
cc-by-nc: cc by nc(?: N)?
cc-by-nd: cc by nd(?: N)?
cc-by-sa: cc by sa(?: N)?
cc-by: cc by(?: N)?
agpl: agpl ?v?N
lgpl: lgpl ?v?N
gpl: gpl ?v?N(?: or later)?
agpl: agplv3
lgpl: lgplv2
lgpl: lgplv3
gpl: gplv2
gpl: gplv3
"""

MENTIONS = r"""
agpl: agpl
lgpl: lgpl
gpl: gpl
public-domain: public domain
proprietary: all rights reserved
proprietary: proprietary licen[sc]e
proprietary: commercial licen[sc]e
proprietary: end user licen[sc]e agreement
proprietary: licensed materials property of
permissive: permissive licen[sc]e
copyleft: copyleft licen[sc]e
"""

#: Sections by falling priority, with the strength of their evidence.
SECTIONS = ((TERMS, 1.0), (IDENTIFIERS, 0.95), (NAMES, 0.9), (MENTIONS, 0.4))
VERSION = r"\d+(?: \d+)?"


class Rule(NamedTuple):
    rank: int
    label: str
    strength: float
    first: str
    pattern: str


def signature_rules() -> list[Rule]:
    """All rules in order of priority."""
    lines = [(line, strength) for section, strength in SECTIONS for line in section.strip().splitlines()]
    rules = []
    for rank, (line, strength) in enumerate(lines):
        label, pattern = line.split(": ", 1)
        pattern = re.sub(r"\bN\b", lambda _: VERSION, pattern)
        rules.append(Rule(rank, label, strength, re.match(r"\w+", pattern)[0], pattern))
    return rules
