"""Signatures of licenses: wordings of their notices, SPDX identifiers, addresses and short names.

One signature a line: label, keyword, confidence and pattern. Patterns are over lower-case words with
single spaces, so that "BSD-3-Clause" reads "bsd 3 clause". The keyword is a word of every match. Where
two signatures match the same words, the earlier line is preferred.
"""

from __future__ import annotations

NOTICES = """
mit hereby 0.95 permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit hereby 0.9 permission is hereby granted free of charge to any person obtaining a copy
mit sublicense 0.9 rights to use copy modify merge publish distribute sublicense and or sell copies of the software
mit copyright 0.85 the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit consortium 0.9 except as contained in this notice the name of the x consortium shall not be used in advertising
mit-0 sublicense 0.9 sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided as is
isc hereby 0.95 permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd hereby 0.95 permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
hpnd hereby 0.9 permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose is hereby granted without fee
hpnd hereby 0.9 permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
postgresql hereby 0.95 permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
bsd redistribution 0.95 redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd redistribution 0.85 redistribution and use in source and binary forms
bsd redistributions 0.85 redistributions of source code must retain the above copyright notice
bsd redistributions 0.85 redistributions in binary form must reproduce the above copyright notice
bsd endorse 0.9 nor the names of its contributors may be used to endorse or promote products derived from this software
bsd advertising 0.9 all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd governed 0.95 use of this source code is governed by a bsd style license
mit governed 0.95 use of this source code is governed by an mit style license
bsd-clear patent 0.85 no express or implied licenses to any party s patent rights are granted by this license
apache compliance 0.9 you may not use this file except in compliance with the license
apache asf 0.95 licensed to the apache software foundation asf under one or more contributor license agreements
apache apache 0.95 licensed under the apache license version 2 0 the license
apache irrevocable 0.85 a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of
apache apache 0.9 this product includes software developed by the apache software foundation
gpl redistribute 0.95 this (?:program|file|software) is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl gnu 0.95 you should have received a copy of the gnu general public license along with this program
gpl copyleft 0.95 the gnu general public license is a free copyleft license for software and other kinds of works
gpl freedom 0.85 the licenses for most software(?: and other practical works)? are designed to take away your freedom to share and change
gpl redistribute 0.8 this is free software and you are welcome to redistribute it under certain conditions
lgpl redistribute 0.95 this (?:library|program|file) is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
lgpl gnu 0.95 you should have received a copy of the gnu (?:lesser|library) general public license along with this (?:library|program)
lgpl supplemented 0.9 incorporates the terms and conditions of version 3 of the gnu general public license supplemented by the additional permissions listed below
agpl redistribute 0.95 this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license
agpl affero 0.95 you should have received a copy of the gnu affero general public license along with this program
agpl affero 0.95 the gnu affero general public license is a free copyleft license for software and other kinds of works
gfdl documentation 0.95 permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
gfdl invariant 0.85 with no invariant sections no front cover texts and no back cover texts
mpl mozilla 0.95 this source code form is subject to the terms of the mozilla public license v 2 0
mpl mpl 0.95 if a copy of the mpl was not distributed with this file you can obtain one at
mpl mozilla 0.95 the contents of this file are subject to the mozilla public license version 1 [01]
epl eclipse 0.95 this program and the accompanying materials are made available under the terms of the eclipse public license
epl eclipse 0.9 the eclipse foundation makes available all content in this plug in
cpl cpl 0.9 the accompanying materials are made available under the terms of the common public license cpl
cddl cddl 0.9 subject to the terms of the common development and distribution license(?: the license)? cddl
eupl eupl 0.95 licensed under the eupl version 1 [12] or as soon they will be approved by the european commission
artistic perl 0.9 you can redistribute it and or modify it under the same terms as perl itself
artistic artistic 0.85 you may distribute under the terms of either the gnu general public license or the artistic license
artistic copyright 0.85 the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control
boost hereby 0.95 permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
boost boost 0.95 distributed under the boost software license version 1 0
unlicense unencumbered 0.95 this is free and unencumbered software released into the public domain
unlicense compile 0.9 anyone is free to copy modify publish use compile sell or distribute this software
zlib liable 0.85 in no event will the authors be held liable for any damages arising from the use of this software
zlib granted 0.9 permission is granted to anyone to use this software for any purpose including commercial applications
zlib plainly 0.9 altered source versions must be plainly marked as such
libpng png 0.85 the png reference library is supplied as is
cc0 waived 0.95 to the extent possible under law the (?:author|person who associated cc0 with this work)(?: s)? has waived all copyright and related or neighbou?ring rights
cc0 affirmer 0.95 affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders
public-domain domain 0.7 (?:placed in|released into|released to|dedicated to) the public domain
public-domain domain 0.7 this (?:file|code|software|work) is in the public domain
sqlite-blessing blessing 0.9 the author disclaims copyright to this source code in place of a legal notice here is a blessing
cc-by creative 0.95 this work is licensed under (?:a|the) creative commons attribution [1234] [05](?: international| generic| unported)? license
cc-by-sa creative 0.95 this work is licensed under (?:a|the) creative commons attribution share ?alike [1234] [05](?: international| generic| unported)? license
cc-by-nd creative 0.95 this work is licensed under (?:a|the) creative commons attribution no ?deriv(?:ative)?s(?: works)? [1234] [05](?: international| generic| unported)? license
cc-by-nc creative 0.95 this work is licensed under (?:a|the) creative commons attribution non ?commercial [1234] [05](?: international| generic| unported)? license
cc-by-nc-sa creative 0.95 this work is licensed under (?:a|the) creative commons attribution non ?commercial share ?alike [1234] [05](?: international| generic| unported)? license
cc-by-nc-nd creative 0.95 this work is licensed under (?:a|the) creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)? [1234] [05](?: international| generic| unported)? license
wtfpl wtfpl 0.9 wtfpl
wtfpl fuck 0.95 do what the fuck you want to public license
beerware beer 0.95 the beer ware license
beerware beer 0.9 if we meet some day and you think this stuff is worth it you can buy me a beer in return
json evil 0.95 the software shall be used for good not evil
ofl font 0.95 this font software is licensed under the sil open font license version 1 [01]
ofl font 0.9 sil open font license
ofl font 0.85 the font software may be sold as part of a larger software package but no copy of one or more of the font software typefaces may be sold by itself
psf psf 0.95 psf is making python available to licensee on an as is basis
psf python 0.9 python software foundation license(?: version 2)?
openssl openssl 0.9 this product includes software developed by the openssl project for use in the openssl toolkit
openssl cryptographic 0.85 this product includes cryptographic software written by eric young
php php 0.95 this source file is subject to version [23] [0-9]+ of the php license
zend zend 0.95 this source file is subject to version 2 00 of the zend license
ncsa ncsa 0.9 university of illinois ncsa open source license
ncsa deal 0.6 to deal with the software without restriction including without limitation the rights to use
w3c w3c 0.9 w3c software(?: notice)? and(?: document)? license
vim vim 0.9 vim is charityware
vim vim 0.85 vim license
ms-pl microsoft 0.95 microsoft public license
ms-rl microsoft 0.95 microsoft reciprocal license
cpl license 0.9 common public license(?: version)? 1 0
ipl ibm 0.9 ibm public license
afl academic 0.95 licensed under the academic free license version [123] [01]
afl academic 0.9 academic free license
osl license 0.95 licensed under the open software license version [123] [01]
upl universal 0.9 universal permissive license
ecl educational 0.9 educational community license
bluoak blue 0.9 blue oak model license
mulan mulan 0.95 licensed under mulan (?:psl v2|permissive software license v2)
mulan mulan 0.9 mulan permissive software license
sspl sspl 0.9 server side public license(?: version 1)? sspl
sspl mongodb 0.9 under the terms of the server side public license version 1 as published by mongodb inc
busl license 0.9 business source license(?: 1 1)?
elastic elastic 0.9 elastic license(?: 2 0)?
odbl odbl 0.9 odbl
odbl database 0.9 open (?:data commons open )?database license
odc-by commons 0.9 open data commons attribution license
pddl commons 0.9 open data commons public domain dedication and license
openrail openrail 0.9 (?:creativeml |bigscience |bigcode )?openrail(?: m)?
llama llama 0.9 llama [23](?: [123])? community license(?: agreement)?
ogl government 0.95 contains public sector information licensed under the open government licence
ogl government 0.9 open government licence
qpl license 0.9 q public license
sleepycat sleepycat 0.9 sleepycat license
icu unicode 0.9 unicode license(?: agreement)?
ftl freetype 0.9 freetype (?:project )?license
ijg jpeg 0.9 this software is based in part on the work of the independent jpeg group
curl curl 0.8 curl license
nvidia nvidia 0.9 nvidia corporation and its licensors retain all intellectual property and proprietary rights
proprietary reserved 0.5 proprietary and confidential all rights reserved
"""

SPDX = """
mit spdx 0.95 spdx license identifier mit
mit-0 spdx 0.95 spdx license identifier mit 0
isc spdx 0.95 spdx license identifier isc
0bsd spdx 0.95 spdx license identifier 0bsd
bsd spdx 0.95 spdx license identifier bsd [1234] clause
bsd-clear spdx 0.95 spdx license identifier bsd 3 clause clear
apache spdx 0.95 spdx license identifier apache [12] [01]
gpl spdx 0.95 spdx license identifier gpl [123] 0(?: only| or later)?
lgpl spdx 0.95 spdx license identifier lgpl [23] [01](?: only| or later)?
agpl spdx 0.95 spdx license identifier agpl [13] 0(?: only| or later)?
gfdl spdx 0.95 spdx license identifier gfdl 1 [123](?: only| or later)?
mpl spdx 0.95 spdx license identifier mpl [12] [01]
epl spdx 0.95 spdx license identifier epl [12] 0
cpl spdx 0.95 spdx license identifier cpl 1 0
cddl spdx 0.95 spdx license identifier cddl 1 [01]
eupl spdx 0.95 spdx license identifier eupl 1 [012]
artistic spdx 0.95 spdx license identifier artistic [12] 0
boost spdx 0.95 spdx license identifier bsl 1 0
busl spdx 0.95 spdx license identifier busl 1 1
unlicense spdx 0.95 spdx license identifier unlicense
zlib spdx 0.95 spdx license identifier zlib
libpng spdx 0.95 spdx license identifier libpng(?: 2 0)?
cc0 spdx 0.95 spdx license identifier cc0 1 0
cc-by spdx 0.95 spdx license identifier cc by [1234] [05]
cc-by-sa spdx 0.95 spdx license identifier cc by sa [1234] [05]
cc-by-nd spdx 0.95 spdx license identifier cc by nd [1234] [05]
cc-by-nc spdx 0.95 spdx license identifier cc by nc [1234] [05]
cc-by-nc-sa spdx 0.95 spdx license identifier cc by nc sa [1234] [05]
cc-by-nc-nd spdx 0.95 spdx license identifier cc by nc nd [1234] [05]
wtfpl spdx 0.95 spdx license identifier wtfpl
beerware spdx 0.95 spdx license identifier beerware
json spdx 0.95 spdx license identifier json
ofl spdx 0.95 spdx license identifier ofl 1 [01]
psf spdx 0.95 spdx license identifier (?:psf|python) 2 0
openssl spdx 0.95 spdx license identifier openssl
php spdx 0.95 spdx license identifier php 3 01?
postgresql spdx 0.95 spdx license identifier postgresql
ncsa spdx 0.95 spdx license identifier ncsa
hpnd spdx 0.95 spdx license identifier hpnd
w3c spdx 0.95 spdx license identifier w3c
vim spdx 0.95 spdx license identifier vim
ms-pl spdx 0.95 spdx license identifier ms pl
ms-rl spdx 0.95 spdx license identifier ms rl
afl spdx 0.95 spdx license identifier afl [123] [012]
osl spdx 0.95 spdx license identifier osl [123] [01]
upl spdx 0.95 spdx license identifier upl 1 0
ecl spdx 0.95 spdx license identifier ecl [12] 0
bluoak spdx 0.95 spdx license identifier blueoak 1 0 0
mulan spdx 0.95 spdx license identifier mulanpsl [12] 0
sspl spdx 0.95 spdx license identifier sspl 1 0
elastic spdx 0.95 spdx license identifier elastic 2 0
odbl spdx 0.95 spdx license identifier odbl 1 0
"""

ADDRESSES = """
mit opensource 0.9 opensource org licen[cs]es?(?: licenses)? mit
isc opensource 0.9 opensource org licenses isc
bsd opensource 0.9 opensource org licenses bsd(?: [23] clause| license)?
apache opensource 0.9 opensource org licenses apache 2 0
apache apache 0.95 apache org licenses(?: license)?(?: [12] [01])?
gpl gnu 0.9 gnu org (?:licenses|copyleft) gpl(?: [23] 0)?
gpl gnu 0.9 gnu org licenses old licenses gpl [12] 0
lgpl gnu 0.9 gnu org (?:licenses|copyleft) lgpl(?: [23] [01])?
agpl gnu 0.9 gnu org licenses agpl(?: 3 0)?
gfdl gnu 0.9 gnu org (?:licenses|copyleft) fdl(?: 1 [23])?
mpl mozilla 0.95 mozilla org mpl(?: 2 0)?
epl eclipse 0.95 eclipse org legal epl (?:v10|v20|2 0)
boost boost 0.95 boost org license 1 0 txt
unlicense unlicense 0.95 unlicense org
cc0 creativecommons 0.95 creativecommons org publicdomain zero 1 0
public-domain creativecommons 0.9 creativecommons org publicdomain mark 1 0
cc-by creativecommons 0.95 creativecommons org licenses by [1234] [05]
cc-by-sa creativecommons 0.95 creativecommons org licenses by sa [1234] [05]
cc-by-nd creativecommons 0.95 creativecommons org licenses by nd [1234] [05]
cc-by-nc creativecommons 0.95 creativecommons org licenses by nc [1234] [05]
cc-by-nc-sa creativecommons 0.95 creativecommons org licenses by nc sa [1234] [05]
cc-by-nc-nd creativecommons 0.95 creativecommons org licenses by nc nd [1234] [05]
ofl sil 0.95 scripts sil org ofl
php php 0.95 php net license 3 01 txt
odbl opendatacommons 0.95 opendatacommons org licenses odbl
odc-by opendatacommons 0.95 opendatacommons org licenses by
pddl opendatacommons 0.95 opendatacommons org licenses pddl
"""

SHORT_NAMES = """
mit licensed 0.9 licensed under (?:the )?mit
mit released 0.9 released under (?:the )?mit
mit distributed 0.9 distributed under (?:the )?mit
mit available 0.8 available under (?:the )?mit
mit licensed 0.8 mit licensed
mit license 0.5 license mit
mit licence 0.6 mit licence
isc licensed 0.9 licensed under (?:the )?isc
isc license 0.7 license isc
bsd bsd 0.8 bsd [01234] clause
bsd bsd 0.8 [01234] clause bsd
bsd licensed 0.9 licensed under (?:the )?bsd
bsd released 0.9 released under (?:the )?bsd
bsd bsd 0.6 bsd licen[cs]ed?
0bsd 0bsd 0.8 0bsd
apache apache 0.8 apache(?: license)? v?2(?: 0)?
apache apache 0.8 apache 1 [01]
apache apache2 0.7 apache2
apache asl 0.7 asl 2 0
apache licensed 0.9 licensed under (?:the )?apache
gpl gpl 0.8 gpl [123] 0(?: only| or later)?
lgpl lgpl 0.8 lgpl [23] [01](?: only| or later)?
agpl agpl 0.8 agpl [13] 0(?: only| or later)?
gfdl gfdl 0.7 gfdl(?: 1 [123])?
mpl mpl 0.8 mpl v?[12] [01]
epl epl 0.8 epl v?[12] 0
boost bsl 0.7 bsl 1 0
busl busl 0.8 busl 1 1
artistic artistic 0.7 artistic [12] 0
zlib licensed 0.9 licensed under (?:the )?zlib
ofl ofl 0.8 ofl 1 [01]
cc-by-nc-nd cc 0.7 cc by nc nd(?: [1234] [05])?
sspl sspl 0.7 sspl
"""


def notice_signatures() -> list[tuple[str, str, str, float]]:
    """All signatures, best priority first: label, keyword, pattern and confidence."""
    lines = (NOTICES + SPDX + ADDRESSES + SHORT_NAMES).split("\n")
    parts = [line.split(" ", 3) for line in lines if line]
    return [(label, keyword, pattern, float(confidence)) for label, keyword, confidence, pattern in parts]
