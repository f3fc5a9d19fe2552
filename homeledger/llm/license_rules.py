"""License detection rules, grouped from highest to lowest priority.

Each table row has a label, keywords (every match contains at least one as a whole word), and a regular expression.
Patterns match whole words in normalized text: lowercased, stripped of punctuation and joined by single spaces, so
``CC BY-NC 4.0`` becomes ``cc by nc 4 0``. The wording comes from the license texts and their standard notices.
"""

from typing import NamedTuple

from homeledger.execution import register_module_by_value

register_module_by_value(__name__)


class Rule(NamedTuple):
    """A license detection rule.

    ``priority`` resolves overlaps. A rule without a label only suppresses others; a pinned rule is never suppressed.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float
    pinned: bool = False


_SHORTHAND = {
    "<v>": r"(?:version |ver |v ?)?",
    "<lic>": r"licen[sc]e",
    "<later>": r"or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "<gap>": r"(?: [^ ]+){0,12}?",
    "<spdx>": r"spdx licen[sc]e identifier",
    "<fsf>": r"as published by the free software foundation (?:either )?version",
    "<ccurl>": r"creativecommons org licenses",
    "<cc>": r"creative commons attribution",
    "<nc>": r"non ?commercial",
    "<sa>": r"share ?alike",
    "<nd>": r"no ?deriv(?:s|atives?)(?: works)?",
}

# Negated mentions, which state that a license does not apply.
_NEGATIONS = r"""
-  not           not (?:licen[sc]ed|released|distributed|available|covered) (?:under|by) (?:the |an? )?(?:gnu )?[^ ]+
-  longer        no longer (?:licen[sc]ed|released|distributed|available) under (?:the |an? )?(?:gnu )?[^ ]+
-  incompatible  incompatible with (?:the )?(?:gnu )?[al]?gpl(?:v[23])?
-  domain        (?:not|never) (?:yet )?(?:in|part of) the public domain
"""

# SPDX identifiers and license URLs.
_SPDX_TAGS = r"""
mit                spdx  <spdx> mit
mit-0              spdx  <spdx> mit 0
apache-2           spdx  <spdx> apache 2 0
bsd-2-clause       spdx  <spdx> bsd 2 clause
bsd-3-clause       spdx  <spdx> bsd 3 clause
bsd-4-clause       spdx  <spdx> bsd 4 clause
0bsd               spdx  <spdx> 0bsd
isc                spdx  <spdx> isc
zlib               spdx  <spdx> zlib
unlicense          spdx  <spdx> unlicense
boost-1            spdx  <spdx> bsl 1 0
busl-1.1           spdx  <spdx> busl 1 1
gpl-2              spdx  <spdx> gpl 2 0(?: only)?
gpl-2-or-later     spdx  <spdx> gpl 2 0 or later
gpl-3              spdx  <spdx> gpl 3 0(?: only)?
gpl-3-or-later     spdx  <spdx> gpl 3 0 or later
lgpl-2.1           spdx  <spdx> lgpl 2 1(?: only)?
lgpl-2.1-or-later  spdx  <spdx> lgpl 2 1 or later
lgpl-3             spdx  <spdx> lgpl 3 0(?: only)?
lgpl-3-or-later    spdx  <spdx> lgpl 3 0 or later
agpl-3             spdx  <spdx> agpl 3 0(?: only)?
agpl-3-or-later    spdx  <spdx> agpl 3 0 or later
mpl-2              spdx  <spdx> mpl 2 0
epl-2              spdx  <spdx> epl 2 0
cc0                spdx  <spdx> cc0 1 0
postgresql         spdx  <spdx> postgresql
python-2           spdx  <spdx> (?:python|psf) 2 0
ncsa               spdx  <spdx> ncsa
x11                spdx  <spdx> x11
cc-by              creativecommons  <ccurl> by \d \d
cc-by-sa           creativecommons  <ccurl> by sa(?: \d \d)?
cc-by-nd           creativecommons  <ccurl> by nd(?: \d \d)?
cc-by-nc           creativecommons  <ccurl> by nc(?: \d \d)?
cc-by-nc-sa        creativecommons  <ccurl> by nc sa(?: \d \d)?
cc-by-nc-nd        creativecommons  <ccurl> by (?:nc nd|nd nc)(?: \d \d)?
cc0                creativecommons  creativecommons org publicdomain zero(?: 1 0)?
public-domain      creativecommons  creativecommons org publicdomain mark(?: 1 0)?
apache-2           apache           apache org licenses license 2 0
apache-1.1         apache           apache org licenses license 1 1
mit                opensource       opensource org licenses? mit(?: license)?
bsd-2-clause       opensource       opensource org licenses? bsd 2 clause
bsd-3-clause       opensource       opensource org licenses? bsd 3 clause
isc                opensource       opensource org licenses? isc
gpl-2              gnu              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3              gnu              gnu org licenses gpl 3 0
lgpl-2.1           gnu              gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3             gnu              gnu org licenses lgpl 3 0
agpl-3             gnu              gnu org licenses agpl(?: 3 0)?
gfdl               gnu              gnu org (?:licenses|copyleft) fdl
mpl-2              mozilla          mozilla org (?:en us )?mpl 2 0
epl-1              eclipse          eclipse org legal epl v10
epl-2              eclipse          eclipse org legal epl (?:2 0|v20)
boost-1            boost            boost org license 1 0 txt
unlicense          unlicense        unlicense org
ofl-1.1            ofl              scripts sil org ofl
odbl               opendatacommons  opendatacommons org licenses odbl
odc-by             opendatacommons  opendatacommons org licenses by
pddl               opendatacommons  opendatacommons org licenses pddl
ogl-uk             nationalarchives nationalarchives gov uk doc open government licence
wtfpl              wtfpl            wtfpl net
"""

# Excerpts from license texts and their required notices.
_LICENSE_TEXTS = r"""
mit                hereby        is hereby granted free of charge to any person obtaining a copy of this software
mit                substantial   this permission notice shall be included in all copies or substantial portions
x11                consortium    the name of the x consortium shall not be used in advertising
boost-1            organization  free of charge to any person or organization obtaining a copy of the software
ofl-1.1            font          free of charge to any person obtaining a copy of the font software
unicode            unicode       free of charge to any person obtaining a copy of the unicode data files
ncsa               deal          to deal with the software without restriction
isc                fee           for any purpose with or without fee is hereby granted provided that the above copyright
0bsd               fee           for any purpose with or without fee is hereby granted the software is provided as is
hpnd               fee           and its documentation for any purpose and without fee is hereby granted
postgresql         fee           for any purpose without fee and without a written agreement is hereby granted
bsd                binary        redistribution and use in source and binary forms with or without modification
bsd-3-clause       endorse       neither the names? of<gap> may be used to endorse or promote products derived from
bsd-4-clause       advertising   all advertising materials mentioning features or use of this software must display
zlib               misrepresented  the origin of this software must not be misrepresented
apache-2           asf           licensed to the apache software foundation asf under one or more contributor license
apache-2           january       apache <lic> version 2 0 january 2004
openssl            openssl       this product includes software developed by the openssl project
php                php           this product includes php software freely available from
unlicense          unencumbered  this is free and unencumbered software released into the public domain
cc0                waived        has waived all copyright and related or neighbou?ring rights
beerware           beer          you think this stuff is worth it you can buy me a beer in return
json               evil          the software shall be used for good not evil
sqlite-blessing    blessing      in place of a legal notice here is a blessing
fsf-all-permissive royalty       are permitted in any medium without royalty provided the copyright notice
fsf-unlimited      unlimited     the free software foundation gives unlimited permission to copy
gpl-1              foundation    gnu general public <lic> <fsf> 1
gpl-2              foundation    gnu general public <lic> <fsf> 2(?: of the <lic>)?
gpl-2-or-later     foundation    gnu general public <lic> <fsf> 2(?: of the <lic>)? <later>
gpl-3              foundation    gnu general public <lic> <fsf> 3(?: of the <lic>)?
gpl-3-or-later     foundation    gnu general public <lic> <fsf> 3(?: of the <lic>)? <later>
lgpl-2-or-later    foundation    library general public <lic> <fsf> 2(?: of the <lic>)? <later>
lgpl-2.1           lesser        lesser general public <lic> <fsf> 2 1(?: of the <lic>)?
lgpl-2.1-or-later  lesser        lesser general public <lic> <fsf> 2 1(?: of the <lic>)? <later>
lgpl-3             lesser        lesser general public <lic> <fsf> 3(?: of the <lic>)?
lgpl-3-or-later    lesser        lesser general public <lic> <fsf> 3(?: of the <lic>)? <later>
agpl-3             affero        affero general public <lic> <fsf> 3(?: of the <lic>)?
agpl-3-or-later    affero        affero general public <lic> <fsf> 3(?: of the <lic>)? <later>
gfdl               invariant     with no invariant sections (?:with )?no front cover texts and (?:with )?no back cover
mpl-2              mozilla       this source code form is subject to the terms of the mozilla public <lic> v 2 0
mpl-1.1            mozilla       the contents of this file are subject to the mozilla public <lic> version 1 1
perl               perl          under the same terms as (?:the )?perl(?: 5 programming language system)? itself
ruby               ruby          under the same terms as ruby(?: itself)?
python-2           psf           this license agreement is between the python software foundation psf
us-government-work government    (?:is|as) a work of the (?:united states|u s|us) (?:federal )?government
proprietary        unauthorized,unauthorised  unauthori[sz]ed (?:copying|reproduction|distribution)<gap> prohibited
proprietary        reproduced    no part of this [^ ]+ may be reproduced
"""

# License names with a version or variant.
_EXACT_NAMES = r"""
mit-0              mit          mit (?:no attribution|0 <lic>)
apache-1           apache       apache (?:software )?<lic> <v>1 0
apache-1.1         apache       apache (?:software )?<lic> <v>1 1
apache-2           apache       apache (?:software )?<lic> <v>2(?: 0)?
apache-2           apache       apache <v>2(?: 0)? <lic>d?
bsd-2-clause       bsd          (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: <lic>)?
bsd-2-clause       bsd,freebsd  (?:simplified bsd|freebsd) <lic>
bsd-2-clause-patent  bsd        bsd (?:2 clause )?(?:plus )?patent <lic>
bsd-3-clause       bsd          (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: <lic>)?
bsd-3-clause       bsd          (?:new|modified|revised) bsd <lic>
bsd-3-clause-clear bsd          clear bsd <lic>|bsd 3 clause clear
bsd-4-clause       bsd          bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd <lic>
0bsd               bsd,0bsd     bsd zero clause|zero clause bsd|0bsd
gpl-1              general      (?:gnu )?general public <lic> <v>1(?: 0)?
gpl-2              general      (?:gnu )?general public <lic> (?:gpl )?<v>2(?: 0)?
gpl-2-or-later     general      (?:gnu )?general public <lic> (?:gpl )?<v>2(?: 0)? <later>
gpl-3              general      (?:gnu )?general public <lic> (?:gpl )?<v>3(?: 0)?
gpl-3-or-later     general      (?:gnu )?general public <lic> (?:gpl )?<v>3(?: 0)? <later>
gpl-2              general      version 2 of the gnu general public <lic>
gpl-3              general      version 3 of the gnu general public <lic>
gpl-2              gpl,gplv2,gpl2  (?:gnu )?(?:gpl <v>2|gplv?2)(?: 0)?
gpl-2-or-later     gpl,gplv2,gpl2  (?:gnu )?(?:gpl <v>2|gplv?2)(?: 0)? <later>
gpl-3              gpl,gplv3,gpl3  (?:gnu )?(?:gpl <v>3|gplv?3)(?: 0)?
gpl-3-or-later     gpl,gplv3,gpl3  (?:gnu )?(?:gpl <v>3|gplv?3)(?: 0)? <later>
lgpl-2             library      (?:gnu )?library general public <lic> <v>2(?: 0)?
lgpl-2-or-later    library      (?:gnu )?library general public <lic> <v>2(?: 0)? <later>
lgpl-2.1           lesser       (?:gnu )?lesser general public <lic> (?:lgpl )?<v>2 1
lgpl-2.1-or-later  lesser       (?:gnu )?lesser general public <lic> (?:lgpl )?<v>2 1 <later>
lgpl-3             lesser       (?:gnu )?lesser general public <lic> (?:lgpl )?<v>3(?: 0)?
lgpl-3-or-later    lesser       (?:gnu )?lesser general public <lic> (?:lgpl )?<v>3(?: 0)? <later>
lgpl-2.1           lgpl,lgplv2  (?:gnu )?(?:lgpl <v>2|lgplv2) 1
lgpl-2.1-or-later  lgpl,lgplv2  (?:gnu )?(?:lgpl <v>2|lgplv2) 1 <later>
lgpl-3             lgpl,lgplv3  (?:gnu )?(?:lgpl <v>3|lgplv3)(?: 0)?
lgpl-3-or-later    lgpl,lgplv3  (?:gnu )?(?:lgpl <v>3|lgplv3)(?: 0)? <later>
agpl-1             affero       affero general public <lic> <v>1(?: 0)?
agpl-3             affero       (?:gnu )?affero general public <lic> (?:agpl )?<v>3(?: 0)?
agpl-3-or-later    affero       (?:gnu )?affero general public <lic> (?:agpl )?<v>3(?: 0)? <later>
agpl-3             agpl,agplv3  (?:gnu )?(?:agpl <v>3|agplv3)(?: 0)?
agpl-3-or-later    agpl,agplv3  (?:gnu )?(?:agpl <v>3|agplv3)(?: 0)? <later>
gfdl-1.1           documentation,gfdl  (?:gnu free documentation <lic>|gfdl) <v>1 1
gfdl-1.2           documentation,gfdl  (?:gnu free documentation <lic>|gfdl) <v>1 2
gfdl-1.3           documentation,gfdl  (?:gnu free documentation <lic>|gfdl) <v>1 3
mpl-1              mozilla,mpl  (?:mozilla public <lic>|mpl) <v>1 0
mpl-1.1            mozilla,mpl  (?:mozilla public <lic>|mpl) <v>1 1
mpl-2              mozilla,mpl  mozilla public <lic> <v>2(?: 0)?|mpl <v>2 0
epl-1              eclipse,epl  (?:eclipse public <lic>|epl) <v>1 0
epl-2              eclipse,epl  (?:eclipse public <lic>|epl) <v>2 0
cddl-1             distribution,cddl  (?:common development and distribution <lic>|cddl) <v>1 0
cddl-1.1           distribution,cddl  (?:common development and distribution <lic>|cddl) <v>1 1
eupl-1.1           european,eupl  (?:european union public <lic>|eupl) <v>1 1
eupl-1.2           european,eupl  (?:european union public <lic>|eupl) <v>1 2
artistic-1         artistic     artistic <lic> <v>1 0
artistic-2         artistic     artistic <lic> <v>2 0
afl-3              academic     academic free <lic> (?:afl )?<v>3 0
osl-3              software     open software <lic> (?:osl )?<v>3 0
ecl-2              educational  educational community <lic> <v>2 0
apsl-2             apple        apple public source <lic> <v>2 0
lppl-1.3           latex,lppl   (?:latex project public <lic>|lppl) <v>1 3[abc]?
cecill-2           cecill       cecill (?:free software )?(?:<lic> )?(?:agreement )?<v>2(?: [01])?
cecill-b           cecill       cecill b
cecill-c           cecill       cecill c
boost-1            boost        boost software <lic>(?: <v>1 0)?
busl-1.1           business     business source <lic>(?: <v>1 1)?
elastic-2          elastic      elastic <lic> <v>2(?: 0)?
mulan-2            mulan        mulan (?:permissive software <lic>|psl) <v>2
ofl-1.1            font,ofl     (?:sil )?open font <lic>(?: <v>1 1)?|ofl <v>1 1
python-2           python       python software foundation <lic>(?: <v>2)?
zpl-2              zope         zope public <lic> (?:zpl )?<v>2 [01]
cc-by              cc           cc by \d \d
cc-by-sa           cc           cc by sa(?: \d \d)?
cc-by-nd           cc           cc by nd(?: \d \d)?
cc-by-nc-sa        cc           cc by nc sa(?: \d \d)?
cc-by-nc-nd        cc           cc by (?:nc nd|nd nc)(?: \d \d)?
cc-by              commons      <cc>(?: \d \d)?
cc-by-sa           commons      <cc> <sa>(?: \d \d)?
cc-by-nd           commons      <cc> <nd>(?: \d \d)?
cc-by-nc           commons      <cc> <nc>(?: \d \d)?
cc-by-nc-sa        commons      <cc> <nc> <sa>(?: \d \d)?
cc-by-nc-nd        commons      <cc> <nc> <nd>(?: \d \d)?
cc-by              namensnennung  creative commons namensnennung
cc-by-sa           namensnennung  (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nd           namensnennung  (?:creative commons )?namensnennung keine ?bearbeitung(?:en)?
cc-by-nc           namensnennung  (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-sa           partage      (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nd           modification (?:creative commons )?attribution pas de modification
cc-by-nc           commerciale  (?:creative commons )?attribution pas d(?: |’)utilisation commerciale
cc-by              commons      creative commons (?:atribución|reconocimiento)
cc-by-sa           commons      creative commons (?:atribución|reconocimiento) compartir ?igual
cc-by-nc           commons      creative commons (?:atribución|reconocimiento) no ?comercial
cc0                cc0,zero     cc0(?: 1 0)?(?: universal)?|(?:creative commons|cc) zero
odbl               database,odbl  open database <lic>|odbl(?: <v>1 0)?
odc-by             commons,odc  open data commons attribution <lic>|odc by(?: <v>1 0)?
pddl               dedication   public domain dedication and <lic>
cdla-permissive    permissive   (?:community data <lic> agreement|cdla) permissive
cdla-sharing       sharing      (?:community data <lic> agreement|cdla) sharing
ogl-uk             government   open government licence <v>[123] 0
ogl-canada         canada       open government <lic> canada
etalab-2           ouverte,etalab  (?:licence ouverte(?: open licence)?|etalab) <v>2 0
dl-de-by-2         datenlizenz  datenlizenz deutschland namensnennung(?: <v>2 0)?
dl-de-zero-2       datenlizenz  datenlizenz deutschland zero(?: <v>2 0)?
polyform-noncommercial   polyform  polyform <nc>
polyform-small-business  polyform  polyform small business
polyform-shield    polyform     polyform shield
openrail           openrail,rail  (?:creativeml|bigscience|bigcode) open ?rail(?: m)?
classpath-exception  classpath  classpath exception
llvm-exception     llvm         llvm exceptions?
gcc-exception      gcc          gcc runtime library exception
commons-clause     commons      commons clause <lic> condition|with (?:the )?commons clause
"""

# The most common notices. Audits compare their counts across runs, so other rules must not suppress them.
_PINNED = r"""
mit       mit     under the mit license
apache-2  apache  apache license version 2
cc-by-nc  nc      cc by nc
"""

# License names without a version.
_NAMES = r"""
mit              mit,expat     (?:mit|expat) (?:style )?<lic>d?
mit              mit           <lic> mit|<lic>d under (?:the )?mit
x11              x11           (?:mit )?x11 <lic>
apache           apache        apache (?:software )?<lic>
bsd              bsd           bsd (?:style |like )?<lic>d?
isc              isc           isc <lic>
zlib             zlib          zlib (?:libpng )?<lic>
libpng           libpng        libpng <lic>
curl             curl          curl <lic>
openssl          openssl       openssl <lic>
openldap         openldap      openldap public <lic>
postgresql       postgresql    postgresql <lic>
php              php           php <lic>
ruby             ruby          ruby (?:s )?<lic>
vim              vim           vim <lic>
icu              icu           icu <lic>
unicode          unicode       unicode (?:inc )?<lic>
w3c              w3c           w3c (?:software|document)(?: and document)?(?: notice and)? <lic>
ncsa             ncsa          ncsa open source <lic>
gpl              general       (?:gnu )?general public <lic>
gpl              gpl           gnu gpl|under (?:the )?gpl|gpl <lic>d?
lgpl             general       (?:gnu )?(?:lesser|library) general public <lic>
lgpl             lgpl          (?:gnu )?lgpl
agpl             affero,agpl   (?:gnu )?(?:affero (?:general public <lic>|gpl)|agpl)
gfdl             documentation,gfdl  (?:gnu )?free documentation <lic>|gfdl
mpl              mozilla       mozilla public <lic>
npl              netscape      netscape public <lic>
epl              eclipse       eclipse public <lic>
edl              eclipse       eclipse distribution <lic>
cpl              common        common public <lic>
cpal             common        common public attribution <lic>
ipl              ibm           ibm public <lic>
cddl             distribution  common development and distribution <lic>
eupl             european,eupl european union public <lic>|eupl
cecill           cecill        cecill <lic>|<lic> cecill
artistic         artistic      (?:perl|under the) artistic <lic>
afl              academic      academic free <lic>
osl              software      open software <lic>
ms-pl            microsoft     microsoft public <lic>
ms-rl            microsoft     microsoft reciprocal <lic>
rpl              reciprocal    reciprocal public <lic>
qpl              q             q public <lic>
upl              permissive    universal permissive <lic>
sspl             server,sspl   server side public <lic>|sspl
sleepycat        sleepycat     sleepycat (?:public )?<lic>
nasa-osa         nasa          nasa open source agreement
blue-oak         oak           blue oak model <lic>
hippocratic      hippocratic   hippocratic <lic>
cern-ohl         cern          cern (?:open hardware <lic>|ohl)
solderpad        solderpad     solderpad hardware <lic>
lppl             latex         latex project public <lic>
free-art         art           free art <lic>|licence art libre
open-publication publication   open publication <lic>
open-game        game          open game <lic>
ogl              government    open government <lic>
unlicense        unlicense     the unlicense
wtfpl            wtfpl         wtfpl
beerware         beerware,ware beer ?ware <lic>
cc-by            cc            cc by <lic>|under (?:a )?cc by
public-domain    domain        (?:released|placed|dedicated|is) (?:in|into|to) the public domain
public-domain    gemeinfrei,domaine,dominio  gemeinfrei|dans le domaine public|de dominio público
all-rights-reserved  reserved     all rights reserved
all-rights-reserved  vorbehalten  alle rechte vorbehalten
all-rights-reserved  droits       tous droits r(?:é|e)serv(?:é|e)s
all-rights-reserved  reservados   todos (?:los derechos|os direitos) reservados
all-rights-reserved  riservati    tutti i diritti (?:sono )?riservati
all-rights-reserved  voorbehouden alle rechten voorbehouden
proprietary      proprietary   proprietary and confidential|confidential and proprietary
eula             agreement     end user <lic> agreement
"""

# Phrases that imply licensing terms without identifying a specific license.
_HINTS = r"""
creative-commons  commons     creative commons
creative-commons  reserved    some rights reserved
copyright-notice  copyright   copyright (?:c |© ?)?(?:19|20)\d\d
copyright-notice  ©           © (?:19|20)\d\d
non-commercial    commercial,noncommercial  for (?:personal (?:and )?)?<nc> (?:use|purposes) only
non-commercial    commercial  not for commercial (?:use|purposes)|commercial use is (?:prohibited|not permitted)
research-only     research,academic  for (?:research|academic) (?:use|purposes) only
no-redistribution redistribute,redistributed  do not redistribute|may not be redistributed
no-model-training train,training  (?:not be used|not for use) (?:to train|for training) (?:ai|machine learning|language)
permission-needed permission  without (?:the )?(?:prior |express ){1,2}written permission
dual-licensed     dual        dual <lic>d
commercial        commercial  (?:requires|under|purchase) a commercial <lic>
see-license-file  file        see (?:the )?(?:<lic>|copying)(?: txt| md)? file
"""


def _rules(
    table: str, priority: int, confidence: float, pinned: bool = False
) -> list[Rule]:
    for placeholder, expansion in _SHORTHAND.items():
        table = table.replace(placeholder, expansion)
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        Rule(
            None if label == "-" else label,
            tuple(keywords.split(",")),
            pattern,
            priority,
            confidence,
            pinned,
        )
        for label, keywords, pattern in rows
    ]


RULES = (
    *_rules(_NEGATIONS, priority=6, confidence=0.0),
    *_rules(_SPDX_TAGS, priority=5, confidence=1.0),
    *_rules(_LICENSE_TEXTS, priority=4, confidence=0.95),
    *_rules(_PINNED, priority=3, confidence=0.9, pinned=True),
    *_rules(_EXACT_NAMES, priority=3, confidence=0.9),
    *_rules(_NAMES, priority=2, confidence=0.7),
    *_rules(_HINTS, priority=1, confidence=0.3),
)
