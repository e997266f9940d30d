"""Signatures of software, content and font licenses, as used by ``license_rules``.

Every line names a label, a keyword that must occur in the text, an expression for the license's
name, and one for its short identifier. Texts are matched as lower-case words with single
spaces between them, so "Apache-2.0" reads ``apache 2 0``.
"""

LICENSES = [
    ("0bsd", "clause", r"zero clause bsd", r"0bsd"),
    ("afl", "academic", r"academic free license(?: v(?:ersion)?)?(?: \d \d)?", r"afl \d \d"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: v(?:ersion)? ?3)?", r"agpl v?3(?: 0)?(?: only| or later)?"),
    ("aladdin", "aladdin", r"aladdin free public license", r"aladdin \d"),
    ("apache-1.1", "apache", r"apache (?:software )?license (?:version )?1 1", r"apache 1 1"),
    ("apache-2.0", "apache", r"apache (?:software |public )?license(?: v(?:ersion)? ?2(?: 0)?| 2 0)?", r"apache 2(?: 0)?"),
    ("apsl", "apple", r"apple public source license(?: \d \d)?", r"apsl \d \d"),
    ("artistic-1.0", "artistic", r"artistic license 1 0", r"artistic 1 0(?: perl)?"),
    ("artistic-2.0", "artistic", r"(?:the )?artistic license(?: 2 0)?", r"artistic 2 0"),
    ("beerware", "beer", r"beer ?ware license", r"beerware"),
    ("bittorrent", "bittorrent", r"bittorrent open source license", r"bittorrent 1 \d"),
    ("blueoak", "oak", r"blue oak model license(?: 1 0 0)?", r"blueoak 1 0 0"),
    ("bsd-2-clause", "bsd", r"(?:simplified|2 clause|two clause|freebsd) bsd license", r"bsd 2 clause(?: patent| views)?"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3 clause|three clause) bsd license", r"bsd 3 clause(?: clear| lbnl)?"),
    ("bsd-4-clause", "bsd", r"(?:original|old|4 clause|four clause) bsd license", r"bsd 4 clause(?: uc)?"),
    ("bsd", "bsd", r"bsd (?:style )?license", r"bsd licensed"),
    ("bsl-1.0", "boost", r"boost software license(?: version)?(?: 1 0)?", r"bsl 1 0"),
    ("busl-1.1", "business", r"business source license(?: 1 1)?", r"busl 1 1"),
    ("bzip2", "bzip2", r"bzip2 (?:and libbzip2 )?license", r"bzip2 1 0 \d"),
    ("cc0-1.0", "cc0", r"cc0 (?:1 0 universal|public domain dedication)", r"cc0 1 0"),
    ("cc-by-nc-nd", "attribution", r"attribution non ?commercial no ?deriv(?:atives|s)(?: \d \d)?", r"cc by nc nd(?: \d \d)?"),
    ("cc-by-nc-sa", "attribution", r"attribution non ?commercial share ?alike(?: \d \d)?", r"cc by nc sa(?: \d \d)?"),
    ("cc-by-nc", "attribution", r"attribution non ?commercial(?: \d \d)?", r"cc by nc(?: \d \d)?"),
    ("cc-by-nd", "attribution", r"attribution no ?deriv(?:atives|s)(?: \d \d)?", r"cc by nd(?: \d \d)?"),
    ("cc-by-sa", "attribution", r"attribution share ?alike(?: \d \d)?", r"cc by sa(?: \d \d)?"),
    ("cc-by", "commons", r"creative commons attribution(?: \d \d)?(?: international| unported)?", r"cc by \d \d"),
    ("cddl", "distribution", r"common development and distribution license(?: 1 \d)?", r"cddl 1 \d"),
    ("cecill", "cecill", r"cecill (?:free software )?license(?: \w+)?", r"cecill (?:\d \d|b|c)"),
    ("clear-bsd", "clear", r"clear bsd license", r"bsd clear"),
    ("cpal", "attribution", r"common public attribution license(?: 1 0)?", r"cpal 1 0"),
    ("cpl-1.0", "common", r"common public license(?: version)?(?: 1 0)?", r"cpl 1 0"),
    ("cua", "cua", r"cua office public license", r"cua opl 1 0"),
    ("d-fsl", "deutsche", r"deutsche freie software lizenz", r"d fsl 1 0"),
    ("ecl-2.0", "educational", r"educational community license(?: version)?(?: 2 0)?", r"ecl 2 0"),
    ("efl", "eiffel", r"eiffel forum license(?: version)?(?: \d)?", r"efl [12] 0"),
    ("elastic-2.0", "elastic", r"elastic license(?: 2 0)?", r"elastic 2 0"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: v(?:ersion)?)? 1 0", r"epl 1 0"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: v(?:ersion)?)?(?: 2 0)?", r"epl 2 0"),
    ("eupl", "european", r"european union public licen[cs]e(?: v(?:ersion)?)?(?: 1 \d)?", r"eupl 1 \d"),
    ("fair", "fair", r"fair license", r"license fair"),
    ("fdl", "documentation", r"(?:gnu )?free documentation license(?: version)?(?: 1 \d)?", r"gfdl 1 \d(?: only| or later)?"),
    ("frameworx", "frameworx", r"frameworx open license(?: 1 0)?", r"frameworx 1 0"),
    ("freetype", "freetype", r"freetype (?:project )?license", r"ftl licensed"),
    ("gpl-1.0", "general", r"general public license (?:v(?:ersion)? ?)?1(?: 0)?", r"gpl v?1(?: 0)?(?: only| or later)?"),
    ("gpl-2.0", "general", r"general public license (?:v(?:ersion)? ?)?2(?: 0)?", r"gpl v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "general", r"general public license (?:v(?:ersion)? ?)?3(?: 0)?", r"gpl v?3(?: 0)?(?: only| or later)?"),
    ("hpnd", "historical", r"historical permission notice and disclaimer", r"hpnd(?: sell variant)?"),
    ("icu", "icu", r"icu license", r"license icu"),
    ("ijg", "jpeg", r"independent jpeg group license", r"license ijg"),
    ("imagemagick", "imagemagick", r"imagemagick license", r"license imagemagick"),
    ("intel", "intel", r"intel open source license", r"license intel"),
    ("ipa", "ipa", r"ipa font license", r"license ipa"),
    ("ipl-1.0", "ibm", r"ibm public license(?: version)?(?: 1 0)?", r"ipl 1 0"),
    ("isc", "isc", r"isc license", r"license isc"),
    ("json", "json", r"json license", r"software shall be used for good not evil"),
    ("lgpl-2.1", "lesser", r"lesser general public license (?:v(?:ersion)? ?)?2(?: 1)?", r"lgpl v?2(?: 1)?(?: only| or later)?"),
    ("lgpl-3.0", "lesser", r"lesser general public license(?: v(?:ersion)? ?3)?", r"lgpl v?3(?: 0)?(?: only| or later)?"),
    ("libpng", "license", r"(?:png reference library|libpng) license(?: version 2)?", r"libpng 2 0"),
    ("liliq", "libre", r"licence libre du qu[^ ]+bec", r"liliq (?:p|r|rplus) 1 1"),
    ("lppl", "latex", r"latex project public license(?: 1 \d)?", r"lppl 1 \d[ac]?"),
    ("lucent", "lucent", r"lucent public license(?: version)?(?: 1 0\d?)?", r"lpl 1 0\d?"),
    ("miros", "miros", r"miros licence", r"license miros"),
    ("mit-0", "attribution", r"mit no attribution(?: license)?", r"mit 0"),
    ("mit", "mit", r"(?:the )?mit license", r"license mit"),
    ("motosoto", "motosoto", r"motosoto open source license", r"license motosoto"),
    ("mpl-1.1", "mozilla", r"mozilla public license (?:v(?:ersion)? ?)?1(?: [01])?", r"mpl 1 [01]"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: (?:v(?:ersion)? ?)?2(?: 0)?)?", r"mpl 2 0"),
    ("ms-pl", "microsoft", r"microsoft public license", r"ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license", r"ms rl"),
    ("mulan-2.0", "mulan", r"mulan (?:permissive software|psl) license(?: v(?:ersion)?)?(?: ?2)?", r"mulanpsl 2 0"),
    ("multics", "multics", r"multics license", r"license multics"),
    ("nasa-1.3", "nasa", r"nasa open source agreement(?: 1 3)?", r"nasa 1 3"),
    ("naumen", "naumen", r"naumen public license", r"license naumen"),
    ("ncsa", "illinois", r"university of illinois (?:ncsa )?open source license", r"license ncsa"),
    ("netcdf", "netcdf", r"netcdf license", r"license netcdf"),
    ("nethack", "nethack", r"nethack general public license", r"license ngpl"),
    ("nokia", "nokia", r"nokia open source license", r"license nokia"),
    ("npl", "netscape", r"netscape public license(?: v(?:ersion)?)?(?: 1 \d)?", r"npl 1 \d"),
    ("ntp", "ntp", r"ntp license", r"license ntp"),
    ("oclc", "oclc", r"oclc research public license(?: 2 0)?", r"oclc 2 0"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database license(?: v(?:ersion)?)?(?: 1 0)?", r"odbl 1 0"),
    ("odc-by", "commons", r"open data commons attribution license", r"odc by(?: 1 0)?"),
    ("ofl-1.1", "font", r"(?:sil )?open font license(?: version)?(?: 1 1)?", r"ofl 1 1"),
    ("ogl-3.0", "government", r"open government licence(?: v(?:ersion)?)?(?: ?3 0)?", r"ogl uk 3 0"),
    ("openldap", "openldap", r"openldap public license", r"oldap 2 \d"),
    ("openssl", "openssl", r"openssl license", r"license openssl"),
    ("osl-3.0", "open", r"open software license(?: v(?:ersion)?)?(?: ?3 0)?", r"osl \d \d"),
    ("pddl", "dedication", r"public domain dedication and license", r"pddl 1 0"),
    ("php-3.01", "php", r"php license(?: version)?(?: 3 01?)?", r"php 3 01?"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", r"license postgresql"),
    ("psf-2.0", "python", r"python software foundation license(?: version)?(?: 2)?", r"psf 2 0"),
    ("python-2.0", "python", r"python license(?: 2 0)?", r"python 2 0"),
    ("qpl-1.0", "public", r"q public license(?: version)?(?: 1 0)?", r"qpl 1 0"),
    ("rpl-1.5", "reciprocal", r"(?<!microsoft )reciprocal public license(?: 1 5)?", r"rpl 1 [15]"),
    ("rpsl", "realnetworks", r"realnetworks public source license(?: v1 0)?", r"rpsl 1 0"),
    ("ruby", "ruby", r"ruby license", r"license ruby"),
    ("simpl", "simple", r"simple public license(?: 2 0)?", r"simpl 2 0"),
    ("sissl", "sun", r"sun industry standards source license", r"sissl(?: 1 2)?"),
    ("sleepycat", "sleepycat", r"sleepycat license", r"license sleepycat"),
    ("spl", "sun", r"sun public license(?: version)?(?: 1 0)?", r"spl 1 0"),
    ("sspl-1.0", "server", r"server side public license(?: v(?:ersion)?)?(?: ?1)?", r"sspl 1 0"),
    ("unicode", "unicode", r"unicode (?:inc )?license(?: agreement)?", r"unicode dfs 201[56]"),
    ("unlicense", "unlicense", r"the unlicense", r"license unlicense"),
    ("upl-1.0", "universal", r"universal permissive license(?: v(?:ersion)?)?(?: 1 0)?", r"upl 1 0"),
    ("vim", "vim", r"vim license", r"license vim"),
    ("vovida", "vovida", r"vovida software license(?: v(?:ersion)?)?(?: ?1 0)?", r"vsl 1 0"),
    ("w3c", "w3c", r"w3c software (?:notice and|and document) license", r"license w3c"),
    ("watcom", "watcom", r"sybase open watcom public license(?: 1 0)?", r"watcom 1 0"),
    ("wtfpl", "public", r"do what the f[^ ]+ you want to public license", r"wtfpl"),
    ("x11", "x11", r"x11 license", r"license x11"),
    ("xfree86", "xfree86", r"xfree86 license(?: 1 1)?", r"xfree86 1 1"),
    ("zlib", "zlib", r"zlib (?:libpng )?license", r"license zlib"),
    ("zope", "zope", r"zope public license(?: version)?(?: 2 \d)?", r"zpl 2 \d"),
]

# Sentences that state a permission without naming the license: label, keyword, expression.
NOTICES = [
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", "domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("apache-2.0", "www", r"www apache org licenses license 2 0"),
    ("mpl-2.0", "mozilla", r"mozilla org mpl 2 0"),
    ("gpl", "gnu", r"gnu org licenses"),
    ("proprietary", "confidential", r"confidential and proprietary"),
]
