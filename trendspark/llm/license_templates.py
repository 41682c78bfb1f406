"""Templates for common licenses and license notices, as ``(label, markup)`` pairs for :mod:`licenses`."""

# Short phrases that name a license. They have no optional or replaceable part.
PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_COPYRIGHT = (
    '<<beginOptional>>Copyright <<var;name="holder";match=".{0,5000}">><<endOptional>>'
)
_SUBJECT = (
    '<<beginOptional>>This <<var;name="work";words="1-3">> is<<endOptional>>'
    '<<var;name="verb";match="licensed|licenced|released|distributed|published|available">> under'
    "<<beginOptional>>the terms of<<endOptional>>"
)
_BSD_CLAUSES = (
    f"{_COPYRIGHT} Redistribution and use in source and binary forms, with or without modification, are permitted"
    ' provided that the following conditions are met: <<var;name="bullet";words="0-1">> Redistributions of source code'
    " must retain the above copyright notice, this list of conditions and the following disclaimer."
    ' <<var;name="bullet";words="0-1">> Redistributions in binary form must reproduce the above copyright notice, this'
    " list of conditions and the following disclaimer in the documentation and/or other materials provided with the"
    " distribution."
)
_AS_IS_DISCLAIMER = (
    'This software is provided by <<var;name="holder";match=".+">> "as is"'
)

# License grants and notices, with markup for their optional and replaceable parts.
NOTICES = (
    (
        "mit",
        f'{_SUBJECT} <<var;name="article";match="the|an">> MIT <<var;name="noun";match="license|licence">>',
    ),
    (
        "mit",
        f"<<beginOptional>>MIT License<<endOptional>> {_COPYRIGHT} Permission is hereby granted, free of charge, to any"
        ' person obtaining a copy of <<var;name="work";words="2-10">> to deal in the Software without restriction,'
        " including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or"
        " sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the"
        " following conditions: The above copyright notice and this permission notice"
        " <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial"
        " portions of the Software.",
    ),
    (
        "apache-2",
        f'{_SUBJECT} the Apache License, <<var;name="version";match="version 2.0|v2.0|2.0">>'
        ' <<beginOptional>>(the "License"); you may not use <<var;name="work";words="1-3">> except in compliance with'
        " the License.<<endOptional>>",
    ),
    ("bsd-2", f"{_BSD_CLAUSES} {_AS_IS_DISCLAIMER}"),
    (
        "bsd-3",
        f'{_BSD_CLAUSES} <<var;name="bullet";words="0-1">> Neither the name of <<var;name="holder";match=".+">> nor the names'
        " of its contributors may be used to endorse or promote products derived from this software without specific"
        f" prior written permission. <<beginOptional>>{_AS_IS_DISCLAIMER}<<endOptional>>",
    ),
    (
        "isc",
        f"{_COPYRIGHT} Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software"
        " for any purpose with or without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License,"
        ' <<var;name="version";match="v. 2.0|version 2.0">>',
    ),
    *(
        (f"gpl-{version}", markup)
        for version in (2, 3)
        for markup in (
            f'{_SUBJECT} the GNU General Public License, <<var;name="version";match="version {version}|v{version}">>',
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
            f" the Free Software Foundation, <<beginOptional>>either<<endOptional>> version {version}"
            " <<beginOptional>>of the License, or (at your option) any later version.<<endOptional>>",
        )
    ),
    *(
        (
            label,
            f'{_SUBJECT} <<var;name="article";words="0-1">> <<var;name="name";match="{label}|Creative Commons {name}">>'
            ' <<var;name="version";match="2.0|2.5|3.0|4.0">> <<beginOptional>>International License<<endOptional>>',
        )
        for label, name in (
            ("cc-by", "Attribution"),
            ("cc-by-sa", "Attribution-ShareAlike"),
            ("cc-by-nc", "Attribution-NonCommercial"),
        )
    ),
    ("all-rights-reserved", f"{_COPYRIGHT} All rights reserved."),
)

TEMPLATES = PHRASES + NOTICES
