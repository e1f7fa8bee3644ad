"""Regex rules for detecting license statements.

Each pattern is matched against lowercase words separated by single spaces, so "Apache-2.0" is normalized to
"apache 2 0". Patterns match whole words, and ``\\w+`` matches any single word. A rule is evaluated only on texts that
contain one of its keywords, so every match must include one of them as a whole word.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license detection rule. When detections overlap, the higher ``priority`` takes precedence."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int


_PATTERN_MACROS = {
    "license": "licen[cs]e",
    "v": "(?:version |ver |v |v)?",
    "or-later": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "fsf": "(?:as published by the free software foundation (?:either )?)?",
    "of-it": "(?: of the licen[cs]e)?",
    "cc": "creative commons",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
}

# Each line below has a label, comma-separated keywords and a pattern. Macros are written in angle brackets.

# Excerpts from license texts and their standard headers.
_LICENSE_TEXT_RULES = r"""
mit            hereby        permission is hereby granted free of charge to any person obtaining a copy of this software
bsl-1.0        hereby        permission is hereby granted free of charge to any person or organization obtaining
ofl            font          free of charge to any person obtaining a copy of the font software
unicode        unicode       to any person obtaining a copy of the unicode data files
ncsa           restriction   to deal with the software without restriction
x11            consortium    the name of the x consortium shall not be used in advertising
isc            fee           distribute this software for any purpose with or without fee is hereby granted provided
0bsd           fee           for any purpose with or without fee is hereby granted the software is provided
hpnd           fee           this software and its documentation for any purpose and without fee is hereby granted
postgresql     fee           for any purpose without fee and without a written agreement is hereby granted
bsd            binary        redistribution and use in source and binary forms with or without modification
bsd-3-clause   endorse       may be used to endorse or promote products derived from this software
bsd-4-clause   advertising   all advertising materials mentioning features or use of this software
zlib           origin        the origin of this software must not be misrepresented
unlicense      unencumbered  this is free and unencumbered software released into the public domain
beerware       beer          you can buy me a beer in return
json           evil          the software shall be used for good not evil
blessing       forgiveness   may you find forgiveness for yourself and forgive others
fsfap          royalty       with or without modification are permitted in any medium without royalty
fsful          unlimited     the free software foundation gives unlimited permission to copy
openssl        openssl       this product includes software developed by the openssl project
php            php           this product includes php (?:software )?freely available from
apache-2.0     asf           licensed to the apache software foundation asf under one or more contributor
cc0-1.0        waived        has waived all copyright and related or neighbou?ring rights
gfdl           invariant     with no invariant sections no front cover texts and no back cover texts
ogl-uk         sector        contains public sector information licen[cs]ed under
proprietary    strictly      unauthori[sz]ed (?:copying|use|reproduction)(?: \w+){0,8} is strictly prohibited
proprietary    reproduced    no part of this \w+ may be reproduced
proprietary    rewritten     may not be published broadcast rewritten or redistributed
"""

# License URLs.
_URL_RULES = r"""
apache-2.0       apache           apache org licenses license 2 0
mit              opensource       opensource org licenses? mit
bsd-2-clause     opensource       opensource org licenses? bsd 2 clause
bsd-3-clause     opensource       opensource org licenses? bsd 3 clause
isc              opensource       opensource org licenses? isc
mpl-2.0          mozilla          mozilla org (?:en us )?mpl 2 0
epl-1.0          eclipse          eclipse org legal epl v10
epl-2.0          eclipse          eclipse org legal epl (?:2 0|v20)
bsl-1.0          boost            boost org license 1 0
unlicense        unlicense        unlicense org
ofl              sil              scripts sil org ofl
odbl             opendatacommons  opendatacommons org licenses odbl
odc-by           opendatacommons  opendatacommons org licenses by
pddl             opendatacommons  opendatacommons org licenses pddl
cc0-1.0          creativecommons  creativecommons org publicdomain zero
public-domain    creativecommons  creativecommons org publicdomain mark
cc-by            creativecommons  creativecommons org licenses by
cc-by-sa         creativecommons  creativecommons org licenses by sa
cc-by-nd         creativecommons  creativecommons org licenses by nd
cc-by-nc         creativecommons  creativecommons org licenses by nc
cc-by-nc-sa      creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd      creativecommons  creativecommons org licenses by nc nd
"""

# License names and abbreviations. A longer match suppresses any shorter match it contains.
_NAME_RULES = r"""
gpl                 general       (?:gnu )?general public <license>
gpl                 gpl           (?:gnu )?gpl
gpl-1.0             general       (?:gnu )?general public <license> <fsf><v>1
gpl-2.0             general       (?:gnu )?general public <license> (?:gpl )?<fsf><v>2
gpl-3.0             general       (?:gnu )?general public <license> (?:gpl )?<fsf><v>3
gpl-2.0             general       version 2 of the gnu general public <license>
gpl-3.0             general       version 3 of the gnu general public <license>
gpl-2.0-or-later    general       (?:gnu )?general public <license> <fsf><v>2(?: 0)?<of-it> <or-later>
gpl-3.0-or-later    general       (?:gnu )?general public <license> <fsf><v>3(?: 0)?<of-it> <or-later>
gpl-2.0             gpl,gplv2     (?:gnu )?gpl(?:v| <v>)2
gpl-3.0             gpl,gplv3     (?:gnu )?gpl(?:v| <v>)3
gpl-2.0-or-later    gpl,gplv2     (?:gnu )?gpl(?:v| <v>)2(?: 0)? <or-later>
gpl-3.0-or-later    gpl,gplv3     (?:gnu )?gpl(?:v| <v>)3(?: 0)? <or-later>
lgpl                general       (?:gnu )?(?:lesser|library) general public <license>
lgpl                lgpl,gpl      (?:gnu )?(?:lgpl|lesser gpl)
lgpl-2.0            general       (?:gnu )?library general public <license> <fsf><v>2
lgpl-2.1            lesser        (?:gnu )?lesser general public <license> <fsf><v>2 1
lgpl-3.0            lesser        (?:gnu )?lesser general public <license> <fsf><v>3
lgpl-2.1-or-later   lesser        (?:gnu )?lesser general public <license> <fsf><v>2 1<of-it> <or-later>
lgpl-3.0-or-later   lesser        (?:gnu )?lesser general public <license> <fsf><v>3(?: 0)?<of-it> <or-later>
lgpl-2.1            lgpl,lgplv2   (?:gnu )?lgpl(?:v| <v>)2 1
lgpl-3.0            lgpl,lgplv3   (?:gnu )?lgpl(?:v| <v>)3
lgpl-2.1-or-later   lgpl,lgplv2   (?:gnu )?lgpl(?:v| <v>)2 1 <or-later>
lgpl-3.0-or-later   lgpl,lgplv3   (?:gnu )?lgpl(?:v| <v>)3(?: 0)? <or-later>
agpl                affero        (?:gnu )?affero (?:general public <license>|gpl)
agpl                agpl          (?:gnu )?agpl
agpl-3.0            affero        (?:gnu )?affero general public <license> <fsf><v>3
agpl-3.0            agpl,agplv3   (?:gnu )?agpl(?:v| <v>)3
agpl-3.0-or-later   affero        (?:gnu )?affero general public <license> <fsf><v>3(?: 0)?<of-it> <or-later>
agpl-3.0-or-later   agpl,agplv3   (?:gnu )?agpl(?:v| <v>)3(?: 0)? <or-later>
gfdl                gnu,gfdl      gnu (?:free documentation <license>|fdl)|gfdl
gfdl-1.2            gnu,gfdl      (?:gnu free documentation <license>|gfdl) <v>1 2
gfdl-1.3            gnu,gfdl      (?:gnu free documentation <license>|gfdl) <v>1 3
classpath-exception classpath     classpath exception
gcc-exception       gcc           gcc runtime library exception
llvm-exception      llvm          llvm exceptions?
cc-by               cc            cc by
cc-by-sa            cc            cc by sa
cc-by-nd            cc            cc by nd
cc-by-nc            cc            cc by nc
cc-by-nc-sa         cc            cc by nc sa
cc-by-nc-nd         cc            cc by nc nd
cc-by               attribution   <cc> attribution
cc-by               attribution   attribution [234] [05] (?:international|unported|generic)
cc-by-sa            attribution   (?:<cc> )?attribution <sa>
cc-by-nd            attribution   (?:<cc> )?attribution <nd>
cc-by-nc            attribution   (?:<cc> )?attribution <nc>
cc-by-nc-sa         attribution   (?:<cc> )?attribution <nc> <sa>
cc-by-nc-nd         attribution   (?:<cc> )?attribution <nc> <nd>
cc-by               namensnennung <cc> namensnennung
cc-by-sa            namensnennung (?:<cc> )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc            namensnennung (?:<cc> )?namensnennung nicht ?kommerziell
cc-by-nd            namensnennung (?:<cc> )?namensnennung keine bearbeitung(?:en)?
cc-by-sa            partage       (?:<cc> )?attribution partage dans les mêmes conditions
cc-by-nc            commerciale   (?:<cc> )?attribution pas d(?: |’)utilisation commerciale
cc-by               commons       <cc> (?:atribución|reconocimiento)
cc-by-sa            commons       <cc> (?:atribución|reconocimiento) compartir ?igual
cc-by-nc            commons       <cc> (?:atribución|reconocimiento) no ?comercial
cc0-1.0             cc0           cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0             zero          (?:<cc>|cc) zero
apache              apache        apache (?:software )?<license>
apache-1.1          apache        apache (?:software )?<license> <v>1 1
apache-2.0          apache        apache (?:software )?<license> <v>2
apache-2.0          apache        apache <v>2(?: 0| <license>)
mit                 mit           mit (?:style )?licen[cs]ed?
mit                 mit           <license> (?:identifier )?mit
mit                 expat         expat <license>
mit-0               mit           mit no attribution|<license> (?:identifier )?mit 0
x11                 x11           x11 <license>
isc                 isc           isc <license>|<license> (?:identifier )?isc
bsd                 bsd           bsd (?:style |like )?licen[cs]ed?
0bsd                0bsd,bsd      0bsd|(?:bsd zero clause|zero clause bsd)(?: <license>)?
bsd-2-clause        bsd           (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: <license>)?
bsd-2-clause        bsd,freebsd   (?:simplified bsd|freebsd) <license>
bsd-3-clause        bsd           (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: <license>)?
bsd-3-clause        bsd           (?:new|modified|revised) bsd <license>
bsd-3-clause-clear  bsd           bsd 3 clause clear|clear bsd <license>
bsd-4-clause        bsd           (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: <license>)?
mpl                 mozilla       mozilla public <license>
mpl-1.0             mozilla,mpl   (?:mozilla public <license>|mpl) <v>1 0
mpl-1.1             mozilla,mpl   (?:mozilla public <license>|mpl) <v>1 1
mpl-2.0             mozilla,mpl   (?:mozilla public <license>|mpl) <v>2
npl                 netscape      netscape public <license>
epl                 eclipse       eclipse public <license>
epl-1.0             eclipse,epl   (?:eclipse public <license>|epl) <v>1 0
epl-2.0             eclipse,epl   (?:eclipse public <license>|epl) <v>2 0
edl                 eclipse       eclipse distribution <license>
cpl                 common        common public <license>
cpal                attribution   common public attribution <license>
cddl                cddl,common   common development and distribution <license>|cddl
cddl-1.0            cddl,common   (?:common development and distribution <license>|cddl) <v>1 0
cddl-1.1            cddl,common   (?:common development and distribution <license>|cddl) <v>1 1
eupl                eupl,union    european union public <license>|eupl
eupl-1.1            eupl,union    (?:european union public <license>|eupl) <v>1 1
eupl-1.2            eupl,union    (?:european union public <license>|eupl) <v>1 2
cecill              cecill        cecill
cecill-b            cecill        cecill b
cecill-c            cecill        cecill c
artistic            artistic      (?:perl artistic|under the artistic) <license>
artistic-1.0        artistic      (?:under the )?artistic (?:<license> )?<v>1 0
artistic-2.0        artistic      (?:under the )?artistic (?:<license> )?<v>2 0
perl                perl          under the same terms as perl itself
afl                 academic      academic free <license>
afl-3.0             academic,afl  (?:academic free <license>|afl) <v>3 0
osl                 software      open software <license>
osl-3.0             software,osl  (?:open software <license>|osl) <v>3 0
ecl                 educational   educational community <license>
bsl-1.0             boost,bsl     boost software <license>|bsl 1 0
zlib                zlib          zlib (?:libpng )?<license>
libpng              libpng        libpng <license>
curl                curl          curl <license>
openssl             openssl       openssl <license>
openldap            openldap      openldap public <license>
postgresql          postgresql    postgresql <license>
python              python,psf    (?:python software foundation|psf) <license>
php                 php           php <license>
ruby                ruby          ruby (?:s )?<license>
vim                 vim           vim <license>
tcl                 tcl           tcl (?:tk )?<license>
zpl                 zope          zope public <license>
qpl                 q             q public <license>
ipl                 ibm           ibm public <license>
spl                 sun           sun public <license>
sissl               sun           sun industry standards source <license>
apsl                apple         apple public source <license>
lpl                 lucent        lucent public <license>
erlpl               erlang        erlang public <license>
rpl                 reciprocal    reciprocal public <license>
ms-pl               microsoft,ms  microsoft public <license>|ms pl
ms-rl               microsoft,ms  microsoft reciprocal <license>|ms rl
nasa                nasa          nasa open source agreement
ncsa                ncsa          ncsa (?:open source )?<license>
upl                 permissive    universal permissive <license>
mulanpsl            mulan         mulan (?:permissive software <license>|psl)
blueoak             oak           blue oak model <license>
sleepycat           sleepycat     sleepycat (?:public )?<license>
ftl                 freetype      freetype (?:project )?<license>
imagemagick         imagemagick   imagemagick <license>
wxwindows           wxwindows     wxwindows (?:library )?<license>
lppl                latex,lppl    latex project public <license>|lppl
w3c                 w3c           w3c (?:software |document |software and document )?(?:notice and )?<license>
unicode             unicode       unicode (?:inc )?<license>
ofl                 font          (?:sil )?open font <license>
ofl-1.1             font,ofl      (?:sil )?(?:open font <license>|ofl) <v>1 1
ubuntu-font         ubuntu        ubuntu font <license>
wtfpl               wtfpl         wtfpl
unlicense           unlicense     (?:the|identifier) unlicense
beerware            beerware,ware beer ?ware <license>
odbl                odbl,database open database <license>|odbl
odc-by              odc,commons   open data commons attribution <license>|odc by
pddl                dedication    public domain dedication (?:and )?<license>
cdla-permissive     permissive    (?:community data <license> agreement|cdla) permissive
cdla-sharing        sharing       (?:community data <license> agreement|cdla) sharing
ogl-uk              government    open government <license>
ogl-canada          canada        open government <license> canada
opl-uk              parliament    open parliament <license>
etalab              ouverte       licence ouverte
dl-de               datenlizenz   datenlizenz deutschland
nlod                norwegian     norwegian <license> for open government data
free-art            art           free art <license>|licence art libre
open-publication    publication   open publication <license>
open-game           game          open game <license>
busl-1.1            source,busl   business source <license>|busl 1 1
sspl                server,sspl   server side public <license>|sspl
elastic             elastic       elastic <license>
fsl                 functional    functional source <license>
commons-clause      commons       commons clause
polyform-nc         polyform      polyform <nc>
polyform-shield     polyform      polyform shield
polyform-strict     polyform      polyform strict
prosperity          prosperity    prosperity public <license>
hippocratic         hippocratic   hippocratic <license>
openrail            openrail,ai   openrail|responsible ai <license>
eula                eula,end      end user <license> agreement|eula
"""

# Rights notices that do not name a specific license.
_NOTICE_RULES = r"""
reserved            reserved        all rights (?:are )?reserved
reserved            vorbehalten     alle rechte vorbehalten
reserved            réservés        tous droits réservés
reserved            reservados      todos los derechos reservados
reserved            reservados      todos os direitos reservados
reserved            riservati       tutti i diritti (?:sono )?riservati
reserved            voorbehouden    alle rechten voorbehouden
reserved            zastrzeżone     wszelkie prawa zastrzeżone
reserved            защищены        все права защищены
some-reserved       reserved        some rights reserved
creative-commons    commons         <cc>(?: <license>)?
crown-copyright     crown           crown copyright
public-domain       domain          (?:released|placed|dedicated|is|are) (?:in|into|to) the public domain
public-domain       restrictions    no known copyright restrictions
proprietary         proprietary     proprietary and confidential|confidential and proprietary
non-commercial      only            for (?:personal (?:and )?)?<nc> (?:use|purposes) only
research-only       purposes        for (?:research|academic|educational) purposes only
no-redistribution   redistribute    (?:do|may) not (?:copy or )?redistribute
no-ai-training      train,training  may not be used (?:to train|for training) (?:ai|machine learning)
"""


def _parse_rules(rule_table: str, priority: int) -> list[LicenseRule]:
    rules = []
    for line in rule_table.strip().splitlines():
        label, keywords, pattern = line.split(maxsplit=2)
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(f"<{macro}>", expansion)
        rules.append(LicenseRule(label, tuple(keywords.split(",")), pattern, priority))
    return rules


RULES = (
    *_parse_rules(_LICENSE_TEXT_RULES, 4),
    *_parse_rules(_URL_RULES, 3),
    *_parse_rules(_NAME_RULES, 2),
    *_parse_rules(_NOTICE_RULES, 1),
)
