"""Patterns that tell licences and notices apart.

They are matched against plain words: A-Z in lower case, and one space for all
signs between words, so "BSD-3-Clause" reads "bsd 3 clause".  ``#`` stands for an
optional "version" or "v" before a number.  The words in front of a pattern must all
occur in a text before the pattern is tried.
"""

#: label | words it needs | the licence's name.  Special versions stand before general ones.
NAMES = r"""
apache-1.0 | apache | apache (software )?licen[cs]e #1 0
apache-1.1 | apache | apache (software )?licen[cs]e #1 1
apache-2.0 | apache | apache (software )?(licen[cs]e )?#2( 0)?
apache | apache | apache (software )?licen[cs]e
mit-0 | mit | mit (no attribution|0)( licen[cs]e)?
mit | mit | mit( x11)? licen[cs]e
x11 | x11 | x11 licen[cs]e
isc | isc | isc licen[cs]e
0bsd | bsd | (bsd zero clause|zero clause bsd|bsd 0 clause)( licen[cs]e)?
bsd-2-clause | bsd | (bsd (2|two) clause|(2|two) clause bsd|simplified bsd|freebsd)( licen[cs]e)?
bsd-3-clause | bsd | (bsd (3|three) clause|(3|three) clause bsd|(new|revised|modified) bsd)( licen[cs]e)?
bsd-4-clause | bsd | (bsd (4|four) clause|(4|four) clause bsd|original bsd)( licen[cs]e)?
bsd | bsd | bsd( style)? licen[cs]e
agpl-3.0-or-later | affero | (gnu )?affero general public licen[cs]e #3( 0)? or (any )?later
agpl-3.0 | affero | (gnu )?affero general public licen[cs]e #3( 0)?
agpl-3.0 | agpl | (gnu )?agpl ?#3( 0)?
agpl | affero | (gnu )?affero general public licen[cs]e
lgpl-2.0 | library | gnu library general public licen[cs]e( #2( 0)?)?
lgpl-2.1-or-later | lesser | (gnu )?lesser general public licen[cs]e #2 1 or (any )?later
lgpl-2.1 | lesser | (gnu )?lesser general public licen[cs]e #2 1
lgpl-2.1 | lgpl | (gnu )?lgpl ?#2 1
lgpl-3.0-or-later | lesser | (gnu )?lesser general public licen[cs]e #3( 0)? or (any )?later
lgpl-3.0 | lesser | (gnu )?lesser general public licen[cs]e #3( 0)?
lgpl-3.0 | lgpl | (gnu )?lgpl ?#3( 0)?
lgpl | lesser | (gnu )?lesser general public licen[cs]e
gpl-1.0 | general public | (gnu )?general public licen[cs]e #1( 0)?
gpl-2.0-or-later | general public | (gnu )?general public licen[cs]e #2( 0)? or (any )?later
gpl-2.0 | general public | (gnu )?general public licen[cs]e #2( 0)?
gpl-2.0 | gpl | (gnu )?gpl ?#2( 0)?
gpl-3.0-or-later | general public | (gnu )?general public licen[cs]e #3( 0)? or (any )?later
gpl-3.0 | general public | (gnu )?general public licen[cs]e #3( 0)?
gpl-3.0 | gpl | (gnu )?gpl ?#3( 0)?
gpl | gnu | gnu (general public licen[cs]e|gpl)
gfdl-1.3 | free documentation | (gnu )?free documentation licen[cs]e #1 3
gfdl | free documentation | (gnu )?free documentation licen[cs]e( #1 [12])?
mpl-1.1 | mozilla | mozilla public licen[cs]e #1 [01]
mpl-2.0 | mozilla | mozilla public licen[cs]e #2( 0)?
mpl | mozilla | mozilla public licen[cs]e
epl-1.0 | eclipse | eclipse public licen[cs]e #1( 0)?
epl-2.0 | eclipse | eclipse public licen[cs]e #2( 0)?
epl | eclipse | eclipse public licen[cs]e
eupl-1.2 | european union | european union public licen[cs]e( #1 2)?
cddl-1.0 | distribution | common development and distribution licen[cs]e( #1 [01])?
cpl-1.0 | common public | common public licen[cs]e( #1( 0)?)?
cpal-1.0 | attribution | common public attribution licen[cs]e( #1( 0)?)?
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
artistic-1.0 | artistic | artistic licen[cs]e #1( 0)?
artistic-2.0 | artistic | artistic licen[cs]e #2( 0)?
artistic | artistic | artistic licen[cs]e
bsl-1.0 | boost | boost software licen[cs]e( #1( 0)?)?
busl-1.1 | business | business source licen[cs]e( #1 1)?
elastic-2.0 | elastic | elastic licen[cs]e( #2( 0)?)?
sspl-1.0 | server side | server side public licen[cs]e( #1)?
afl-3.0 | academic | academic free licen[cs]e( #3( 0)?)?
osl-3.0 | open software | open software licen[cs]e( #3( 0)?)?
ofl-1.1 | open font | (sil )?open font licen[cs]e( #1 1)?
odbl-1.0 | database | open (data commons open )?database licen[cs]e( #1( 0)?)?
odc-by-1.0 | commons | open data commons attribution licen[cs]e( #1( 0)?)?
pddl-1.0 | domain | (open data commons )?public domain dedication and licen[cs]e
ogl-uk-3.0 | government | open government licen[cs]e( #[123]( 0)?)?
etalab-2.0 | ouverte | licence ouverte( etalab)?( #2( 0)?)?
python-2.0 | python | python (software foundation )?licen[cs]e( #2)?
php-3.01 | php | php licen[cs]e( #3 01)?
ruby | ruby | ruby licen[cs]e
zlib | zlib | zlib( libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e( #2)?
openssl | openssl | openssl licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
ncsa | ncsa | (university of illinois )?ncsa( open source)? licen[cs]e
w3c | w3c | w3c (software( notice and)? |document )?licen[cs]e
curl | curl | curl licen[cs]e
vim | vim | vim licen[cs]e
wtfpl | want | do what the [a-z]+ you want to public licen[cs]e
unlicense | unlicense | (the )?unlicense
ecl-2.0 | educational | educational community licen[cs]e( #2( 0)?)?
upl-1.0 | permissive | universal permissive licen[cs]e( #1( 0)?)?
qpl-1.0 | public | q public licen[cs]e( #1( 0)?)?
mulan-psl-2.0 | mulan | mulan (permissive software|psl) licen[cs]e( #2)?
openrail | responsible | (open )?responsible ai licen[cs]e( m)?
llama-community | llama | llama [0-9 ]*community licen[cs]e
cc0-1.0 | cc0 | (creative commons )?cc0( #1( 0)?)?( universal)?
cc0-1.0 | commons zero | creative commons zero( #1( 0)?)?
cc-by-nc-nd | cc nd | cc by nc nd( #[1-4] [05])?
cc-by-nc-sa | cc sa | cc by nc sa( #[1-4] [05])?
cc-by-nc | cc nc | cc by nc( #[1-4] [05])?
cc-by-nd | cc nd | cc by nd( #[1-4] [05])?
cc-by-sa | cc sa | cc by sa( #[1-4] [05])?
cc-by-nc-nd | commons noderivatives | creative commons attribution noncommercial noderivatives( #[1-4] [05])?
cc-by-nc-sa | commons sharealike | creative commons attribution non ?commercial share ?alike( #[1-4] [05])?
cc-by-nc | commons noncommercial | creative commons attribution noncommercial( #[1-4] [05])?
cc-by-nd | commons noderivatives | creative commons attribution noderivatives( #[1-4] [05])?
cc-by-sa | commons attribution | creative commons attribution share ?alike( #[1-4] [05])?
cc-by | commons attribution | creative commons attribution( #[1-4] [05])?
creative-commons | commons | creative commons( public)? licen[cs]e
"""

#: How names are used, surest first: rule | words it needs | pattern, with NAME for a name above and LABEL for its label.
FORMS = r"""
identifier | spdx identifier | spdx licen[cs]e identifier LABEL
grant | under | (licen[cs]ed|released|distributed|available|published|provided|covered|offered)( to you)? under( the)?( terms( and conditions)? of)?( the)? NAME
grant | by | (licen[cs]ed|governed|covered) by( the)?( terms( and conditions)? of)?( the)? NAME
name |  | NAME
"""

#: label | words it needs | words of a licence's own text, of its address or of a notice.
TEXTS = r"""
mit | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software
isc | hereby granted | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution binary | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse promote | neither the name of .{1,80}? may be used to endorse or promote products
bsd-4-clause | advertising acknowledgement | all advertising materials mentioning features or use of this software must display
apache-2.0 | apache org | apache org licen[cs]es license 2 0
apache-2.0 | compliance | you may not use this file except in compliance with the license
gpl | redistribute modify | you can redistribute it and or modify it under the terms of the gnu
gpl | gnu org | gnu org (licen[cs]es|copyleft) gpl
lgpl | gnu org | gnu org (licen[cs]es|copyleft) lgpl
agpl | gnu org | gnu org licen[cs]es agpl
mpl-2.0 | mozilla org | mozilla org mpl 2 0
mit | opensource org | opensource org licen[cs]es mit
bsd | opensource org | opensource org licen[cs]es bsd
zlib | misrepresented | the origin of this software must not be misrepresented
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | want | you just do what the [a-z]+ you want to
bsl-1.0 | boost | boost org license 1 0
cc0-1.0 | creativecommons | creativecommons org publicdomain zero
cc-by-nc-nd | creativecommons | creativecommons org licen[cs]es by nc nd
cc-by-nc-sa | creativecommons | creativecommons org licen[cs]es by nc sa
cc-by-nc | creativecommons | creativecommons org licen[cs]es by nc
cc-by-nd | creativecommons | creativecommons org licen[cs]es by nd
cc-by-sa | creativecommons | creativecommons org licen[cs]es by sa
cc-by | creativecommons | creativecommons org licen[cs]es by
public-domain | public domain | (released|dedicated|placed)( in)?(to)? the public domain
public-domain | public domain | (is|are) in the public domain
proprietary | confidential | proprietary and confidential
proprietary | prior written | without( the)?( express)? prior written (permission|consent)
proprietary | unauthorized | unauthorized (copying|use|reproduction|distribution)( or [a-z]+)? of this
no-commercial-use | commercial | (not for commercial use|for non ?commercial (use|purposes) only)
no-warranty | warranty | without warrant(y|ies) of any kind
copyright | copyright | copyright( c| ©)? (19|20)[0-9]{2}
"""

#: Phrases that always count, whatever else is found around them: label | phrase.
PHRASES = """
cc-by | cc by
gpl | general public license
reserved | all rights reserved
"""
