"""License detection rules, ordered from weakest to strongest evidence.

Each line has a label, comma-separated keywords (every match must contain one) and a regular expression.
Patterns match whole lowercase words joined by single spaces, so "GPL-2.0" is normalized to "gpl 2 0".
The `...` macro matches up to six words, and `VERSION ` matches an optional "v", "ver" or "version".
"""

# Rights statements that do not name a license.
HINTS = r"""
copyright-notice  copyright     copyright (?:c |© )?(?:19|20)\d\d
copyright-notice  ©             © (?:19|20)\d\d
copyright-notice  copyrighted   copyrighted (?:by|material|work)
copyright-notice  copyright     protected by (?:\S+ ){0,2}copyright
copyright-notice  urheberrechtlich urheberrechtlich geschützt
unnamed-license   license,licence see (?:the )?(?:accompanying |included )?(?:file )?licen[cs]e (?:file|txt|md)
unnamed-license   copying       see the file copying
unnamed-license   spdx          spdx license identifier
dual-license      dual          dual licen[cs]ed
permission        permission    (?:reprinted|reproduced|used) (?:here )?(?:with|by) (?:kind )?permission
fair-use          fair          fair use (?:notice|disclaimer|doctrine)
"""

# Four phrases that are always reported, even when a stronger match overlaps them.
BASE_PHRASES = r"""
gpl               gnu           gnu general public license
apache            apache        apache license
cc-by             cc            cc by
mit               mit           mit license
"""

# License family names without a version.
FAMILIES = r"""
gpl               gpl           (?:gnu|under the|terms of the) gpl
gpl               gpl           gpl licen[cs]ed?
gpl               licence       gnu general public licence
gpl               gnu           gnu public licen[cs]e
gpl               publique      licence publique générale gnu
gpl               licencia      licencia pública general (?:de )?gnu
lgpl              lgpl          (?:gnu )?lgpl
lgpl              lesser,library (?:gnu )?(?:lesser|library) general public licen[cs]e
agpl              agpl          (?:gnu )?agpl
agpl              affero        (?:gnu )?affero (?:general public licen[cs]e|gpl)
gfdl              gfdl,fdl      gfdl|gnu fdl
gfdl              documentation (?:gnu )?free documentation licen[cs]e
gfdl              dokumentation gnu lizenz für freie dokumentation
apache            apache        apache (?:software licen[cs]e|licence|licen[cs]ed|lizenz)
apache            apache        licen(?:ce|cia) apache
mit               licence,licensed,licenced mit licen(?:ce|[cs]ed)
mit               licence,licencia licen(?:ce|cia) mit
mit               lizenz        unter der mit lizenz
mit               style         mit style licen[cs]e
mit               expat         expat licen[cs]e
bsd               bsd           bsd (?:style |like )?licen[cs]ed?
bsd               berkeley      berkeley software distribution licen[cs]e
mpl               mozilla       mozilla public licen[cs]e
epl               eclipse       eclipse public licen[cs]e
eupl              eupl,european eupl|european union public licen[cs]e
cddl              cddl,development cddl|common development and distribution licen[cs]e
cpl               common        common public licen[cs]e
artistic          artistic      (?:perl|under the|terms of the) artistic licen[cs]e
afl               academic      academic free licen[cs]e
osl               software      open software licen[cs]e
ecl               educational   educational community licen[cs]e
lppl              lppl,latex    lppl|latex project public licen[cs]e
ofl               font          (?:sil )?open font licen[cs]e
cecill            cecill        cecill
creative-commons  creative      creative commons
ogl               government    open government licen[cs]e
rail              rail,openrail openrail|open rail|rail licen[cs]e
public-domain     domain        (?:in|into|to) the public domain
public-domain     gemeinfrei    gemeinfrei
public-domain     domaine       dans le domaine public
public-domain     dominio       (?:de|en el|al) dominio público
all-rights-reserved reserved    all rights reserved
all-rights-reserved vorbehalten alle rechte vorbehalten
all-rights-reserved droits      tous droits r(?:é|e)serv(?:é|e)s
all-rights-reserved derechos    todos los derechos reservados
all-rights-reserved direitos    todos os direitos reservados
all-rights-reserved diritti     tutti i diritti (?:sono )?riservati
all-rights-reserved voorbehouden alle rechten voorbehouden
all-rights-reserved wszelkie    wszelkie prawa zastrzeżone
some-rights-reserved reserved   some rights reserved
proprietary       proprietary   proprietary and confidential|confidential and proprietary
proprietary       eula,agreement eula|end user licen[cs]e agreement
proprietary       unauthorized,unauthorised unauthori[sz]ed (?:copying|reproduction|distribution|use) ... prohibited
proprietary       reproduced    no part of this ... may be reproduced
proprietary       redistributed may not be ... redistributed
proprietary       secrets       contains (?:\S+ ){0,2}trade secrets
non-commercial    commercial,noncommercial for (?:personal (?:and |or )?)?non ?commercial (?:use|purposes) only
non-commercial    commercial    commercial use is (?:strictly )?(?:prohibited|not permitted|not allowed)
non-commercial    commercial    not for commercial use
research-only     research,academic for (?:research|academic) (?:use|purposes) only
no-ai-training    train,training (?:may|must) not be used (?:to train|for training) ... (?:ai|models?|intelligence)
no-ai-training    mining        text and data mining ... (?:reserved|prohibited)
no-ai-training    noai,noimageai noai|noimageai
"""

# Specific licenses, identified by name and version, SPDX identifier or URL.
IDENTIFIERS = r"""
gpl-1.0           general       (?:gnu )?general public licen[cs]e VERSION 1(?: 0)?
gpl-2.0           general       (?:gnu )?general public licen[cs]e (?:gpl )?VERSION 2(?: 0)?
gpl-2.0           general       version 2 of the gnu general public licen[cs]e
gpl-2.0           gpl,gpl2,gplv2 (?:gnu )?gpl(?: VERSION |v)?2(?: 0)?
gpl-3.0           general       (?:gnu )?general public licen[cs]e (?:gpl )?VERSION 3(?: 0)?
gpl-3.0           general       version 3 of the gnu general public licen[cs]e
gpl-3.0           gpl,gpl3,gplv3 (?:gnu )?gpl(?: VERSION |v)?3(?: 0)?
lgpl-2.0          library       (?:gnu )?library general public licen[cs]e VERSION 2(?: 0)?
lgpl-2.0          lgpl,lgpl2,lgplv2 (?:gnu )?lgpl(?: VERSION |v)?2(?: 0)?
lgpl-2.1          lesser        (?:gnu )?lesser general public licen[cs]e (?:lgpl )?VERSION 2 1
lgpl-2.1          lgpl,lgpl2,lgplv2 (?:gnu )?lgpl(?: VERSION |v)?2 1
lgpl-3.0          lesser        (?:gnu )?lesser general public licen[cs]e (?:lgpl )?VERSION 3(?: 0)?
lgpl-3.0          lgpl,lgpl3,lgplv3 (?:gnu )?lgpl(?: VERSION |v)?3(?: 0)?
agpl-1.0          affero        affero general public licen[cs]e VERSION 1(?: 0)?
agpl-3.0          affero        (?:gnu )?affero (?:general public licen[cs]e|gpl) (?:agpl )?VERSION 3(?: 0)?
agpl-3.0          agpl,agpl3,agplv3 (?:gnu )?agpl(?: VERSION |v)?3(?: 0)?
gfdl-1.1          gfdl,documentation (?:gfdl|(?:gnu )?free documentation licen[cs]e) VERSION 1 1
gfdl-1.2          gfdl,documentation (?:gfdl|(?:gnu )?free documentation licen[cs]e) VERSION 1 2
gfdl-1.3          gfdl,documentation (?:gfdl|(?:gnu )?free documentation licen[cs]e) VERSION 1 3
classpath-exception classpath   classpath exception
gcc-exception     gcc           gcc runtime library exception
llvm-exception    llvm          llvm exceptions?
apache-1.0        apache        apache (?:(?:software )?licen[cs]e )?VERSION 1 0
apache-1.1        apache        apache (?:(?:software )?licen[cs]e )?VERSION 1 1
apache-2.0        apache        apache (?:software )?licen[cs]e VERSION 2(?: 0)?
apache-2.0        apache        apache VERSION 2(?: 0)? licen[cs]ed?
apache-2.0        apache        (?:identifier|licen[cs]e|under) apache 2 0
apache-2.0        apache        apache org licenses license 2 0
mit               identifier    spdx license identifier mit
mit               opensource    opensource org licenses? mit(?: license)?
mit-0             attribution,identifier mit no attribution|spdx license identifier mit 0
x11               x11           (?:mit )?x11 licen[cs]e
isc               isc           isc licen[cs]e|(?:identifier|licenses) isc
0bsd              0bsd,bsd      0bsd|(?:bsd zero clause|zero clause bsd)(?: licen[cs]e)?
bsd-1-clause      bsd           bsd 1 clause(?: licen[cs]e)?
bsd-2-clause      bsd           (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: licen[cs]e)?
bsd-2-clause      simplified,freebsd (?:simplified bsd|freebsd) licen[cs]e
bsd-2-clause-patent patent      bsd (?:2 clause )?(?:plus )?patent(?: licen[cs]e)?
bsd-3-clause      bsd           (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[cs]e)?
bsd-3-clause      bsd           (?:new|modified|revised) bsd licen[cs]e
bsd-3-clause-clear bsd          bsd 3 clause clear|clear bsd licen[cs]e
bsd-4-clause      bsd           (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: licen[cs]e)?
bsd-4-clause      bsd           (?:original|old) bsd licen[cs]e
mpl-1.0           mpl,mozilla   (?:mpl|mozilla public licen[cs]e) VERSION 1 0
mpl-1.1           mpl,mozilla   (?:mpl|mozilla public licen[cs]e) VERSION 1 1
mpl-2.0           mpl,mozilla   (?:mpl|mozilla public licen[cs]e) VERSION 2(?: 0)?
npl               netscape      netscape public licen[cs]e
epl-1.0           epl,eclipse   (?:epl|eclipse public licen[cs]e) VERSION 1 ?0
epl-2.0           epl,eclipse   (?:epl|eclipse public licen[cs]e) VERSION 2 ?0
edl-1.0           eclipse       eclipse distribution licen[cs]e
eupl-1.1          eupl,european (?:eupl|european union public licen[cs]e) VERSION 1 1
eupl-1.2          eupl,european (?:eupl|european union public licen[cs]e) VERSION 1 2
cddl-1.0          cddl,development (?:cddl|common development and distribution licen[cs]e) VERSION 1 0
cddl-1.1          cddl,development (?:cddl|common development and distribution licen[cs]e) VERSION 1 1
cecill-2.1        cecill        cecill (?:licen[cs]e )?VERSION 2 1
cecill-b          cecill        cecill b
cecill-c          cecill        cecill c
artistic-1.0      artistic      artistic (?:licen[cs]e )?VERSION 1 0
artistic-2.0      artistic      artistic (?:licen[cs]e )?VERSION 2 0
afl-3.0           afl,academic  (?:afl|academic free licen[cs]e) VERSION 3 0
osl-3.0           osl,software  (?:osl|open software licen[cs]e) VERSION 3 0
ecl-2.0           ecl,educational (?:ecl|educational community licen[cs]e) VERSION 2 0
lppl-1.3          lppl,latex    (?:lppl|latex project public licen[cs]e) VERSION 1 3[a-c]?
ofl-1.1           ofl,font      (?:ofl|(?:sil )?open font licen[cs]e) VERSION 1 1
ufl-1.0           ubuntu        ubuntu font licen[cs]e
bsl-1.0           boost,bsl     boost software licen[cs]e|bsl 1 0
zlib              zlib          zlib (?:libpng )?licen[cs]e|identifier zlib
libpng            libpng        libpng licen[cs]e
openssl           openssl,ssleay (?:openssl|ssleay) licen[cs]e
postgresql        postgresql    postgresql licen[cs]e
python-2.0        python,psf    (?:python software foundation|psf) licen[cs]e
php-3.01          php           php licen[cs]e
ruby              ruby          ruby licen[cs]e
vim               vim           vim licen[cs]e
curl              curl          curl licen[cs]e
zpl               zope          zope public licen[cs]e
ncsa              ncsa          ncsa (?:open source )?licen[cs]e
upl-1.0           universal,upl universal permissive licen[cs]e|upl 1 0
ms-pl             microsoft,ms  microsoft public licen[cs]e|ms pl
ms-rl             microsoft,ms  microsoft reciprocal licen[cs]e|ms rl
apsl              apple         apple public source licen[cs]e
ipl-1.0           ibm           ibm public licen[cs]e
qpl-1.0           qpl,q         q public licen[cs]e|qpl 1 0
cpal-1.0          cpal,attribution common public attribution licen[cs]e|cpal 1 0
rpl               reciprocal    reciprocal public licen[cs]e
nasa-1.3          nasa          nasa open source agreement
sleepycat         sleepycat     sleepycat licen[cs]e
mulanpsl-2.0      mulan,mulanpsl mulan (?:permissive software licen[cs]e|psl)|mulanpsl
blueoak-1.0       oak           blue oak model licen[cs]e
w3c               w3c           w3c (?:software|document) (?:and document |notice and )?licen[cs]e
unicode           unicode       unicode (?:inc )?licen[cs]e
icu               icu           icu licen[cs]e
wtfpl             wtfpl         wtfpl
beerware          beerware,beer beer ?ware licen[cs]e
unlicense         unlicense     (?:the|identifier) unlicense|unlicense org
sspl-1.0          sspl,server   sspl|server side public licen[cs]e
busl-1.1          busl,business busl 1 1|business source licen[cs]e
elastic-2.0       elastic       elastic licen[cs]e(?: VERSION 2 0)?
fsl-1.1           functional    functional source licen[cs]e
confluent-community confluent   confluent community licen[cs]e
rsal              redis         redis source available licen[cs]e
commons-clause    clause        commons clause
polyform-noncommercial polyform polyform non ?commercial
polyform-shield   polyform      polyform shield
polyform-small-business polyform polyform small business
hippocratic       hippocratic   hippocratic licen[cs]e
prosperity        prosperity    prosperity public licen[cs]e
openrail-m        rail,openrail (?:creativeml |bigscience |bigcode )?open ?rail m
llama-community   llama         llama \d(?: \d)? community licen[cs]e
cc0-1.0           cc0           cc0(?: 1 0)?
cc0-1.0           zero          (?:cc|creative commons) zero
cc0-1.0           publicdomain  creativecommons org publicdomain zero
cc-pdm            publicdomain,mark creativecommons org publicdomain mark|public domain mark
cc-by             creative      creative commons (?:attribution|by|namensnennung|paternité|reconocimiento|atribución)
cc-by             creativecommons creativecommons org licenses by
cc-by-2.0         cc            cc by 2 0
cc-by-2.5         cc            cc by 2 5
cc-by-3.0         cc,creative   (?:cc by|creative commons attribution) 3 0
cc-by-4.0         cc,creative   (?:cc by|creative commons attribution) 4 0
cc-by-sa          cc,creative   (?:cc|creative commons) by sa
cc-by-sa          attribution   (?:creative commons )?attribution share ?alike
cc-by-sa          creativecommons creativecommons org licenses by sa
cc-by-sa          namensnennung (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-sa          partage       (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-sa          atribución    (?:creative commons )?atribución compartir ?igual
cc-by-nd          cc,creative   (?:cc|creative commons) by nd
cc-by-nd          attribution   (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-nd          creativecommons creativecommons org licenses by nd
cc-by-nd          namensnennung (?:creative commons )?namensnennung keine bearbeitung(?:en)?
cc-by-nc          cc,creative   (?:cc|creative commons) by nc
cc-by-nc          attribution   (?:creative commons )?attribution non ?commercial
cc-by-nc          creativecommons creativecommons org licenses by nc
cc-by-nc          namensnennung (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nc          commerciale   (?:creative commons )?attribution pas d(?: |’)utilisation commerciale
cc-by-nc          atribución    (?:creative commons )?atribución no ?comercial
cc-by-nc-sa       cc,creative   (?:cc|creative commons) by nc sa
cc-by-nc-sa       attribution   (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc-sa       creativecommons creativecommons org licenses by nc sa
cc-by-nc-nd       cc,creative   (?:cc|creative commons) by nc nd
cc-by-nc-nd       attribution   (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-nd       creativecommons creativecommons org licenses by nc nd
odbl-1.0          odbl,database odbl|open database licen[cs]e
odc-by-1.0        odc,attribution odc by|open data commons attribution licen[cs]e
pddl-1.0          pddl,dedication (?:odc pddl|pddl 1 0)|public domain dedication and licen[cs]e
cdla-permissive   cdla,community (?:cdla|community data licen[cs]e agreement) permissive
cdla-sharing      cdla,community (?:cdla|community data licen[cs]e agreement) sharing
ogl-uk-3.0        government,ogl (?:open government licen[cs]e|ogl uk) VERSION 3(?: 0)?
ogl-canada        canada        open government licen[cs]e canada
etalab-2.0        etalab,ouverte licence ouverte|etalab 2 0
dl-de-by-2.0      datenlizenz   datenlizenz deutschland namensnennung
dl-de-zero-2.0    datenlizenz   datenlizenz deutschland zero
free-art          art           free art licen[cs]e|licence art libre
opl-1.0           publication   open publication licen[cs]e
open-game         game          open game licen[cs]e
"""

# Phrases unique to a single license's text or standard notice.
WORDINGS = r"""
mit               hereby        hereby granted free of charge to any person obtaining a copy of this software
bsl-1.0           organization  granted free of charge to any person or organization obtaining a copy
ofl-1.1           font          to any person obtaining a copy of the font software
isc               fee           distribute this software for any purpose with or without fee is hereby granted provided
bsd               redistribution redistribution and use in source and binary forms
bsd-3-clause      endorse       neither the name of (?:\S+ ){1,16}be used to endorse or promote products
bsd-4-clause      advertising   all advertising materials mentioning features or use of this software
zlib              misrepresented the origin of this software must not be misrepresented
json              evil          shall be used for good not evil
unlicense         unencumbered  free and unencumbered software released into the public domain
beerware          beer          you can buy me a beer in return
apache-2.0        asf           licensed to the apache software foundation asf under one or more contributor
mpl-2.0           mozilla       source code form is subject to the terms of the mozilla public license
perl              perl          under the same terms as perl(?: 5)? itself
gpl-2.0           foundation    gnu general public license as published by ... foundation (?:either )?version 2
gpl-3.0           foundation    gnu general public license as published by ... foundation (?:either )?version 3
lgpl-2.1          lesser        gnu lesser general public license as published by ... version 2 1
lgpl-3.0          lesser        gnu lesser general public license as published by ... version 3
agpl-3.0          affero        gnu affero general public license as published by ... version 3
or-later          later         or at your option any later version
gfdl              invariant     with no invariant sections no front cover texts
fsfap             royalty       are permitted in any medium without royalty provided the copyright notice
cc0-1.0           waived        waived all copyright and related or neighbou?ring rights
public-domain     disclaims     the author disclaims copyright to this
us-government-work government   work of the (?:united states|u s) (?:federal )?government
"""

# Statements that a license does not apply. These suppress license names matched within their span.
NEGATIONS = r"""
denied            under         (?:not|no longer|never) (?:licen[cs]ed|released|distributed) under (?:\S+ ){0,2}\S+
denied            covered       (?:not|no longer) covered by (?:\S+ ){1,5}licen[cs]e
denied            apply         licen[cs]e does not apply
"""
