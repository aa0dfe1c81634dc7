"""Templates for license detection, written in the markup documented in the ``licenses`` module.

The full texts and standard notices use the wording prescribed by each license.
"""

from typing import NamedTuple

MENTION = "mention"
NOTICE = "notice"
FULL_TEXT = "full_text"
# Confidence that a document is under the license, by kind of match.
CONFIDENCE = {MENTION: 0.4, NOTICE: 0.8, FULL_TEXT: 1.0}


class Template(NamedTuple):
    label: str
    kind: str
    markup: str


_GRANT = '<<var;name="grant";match="licensed|released|distributed|available|published">> under'
_TERMS_OF = "<<beginOptional>>the terms of<<endOptional>>"

_MIT_TEXT = """
<<beginOptional>>MIT License<<endOptional>>
<<beginOptional>>Copyright <<var;name="holder";words="20">><<endOptional>>
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND <<var;match="NONINFRINGEMENT|NON-INFRINGEMENT">>.
IN NO EVENT SHALL <<var;name="holder">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.
"""

_BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
<<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY <<var;name="holder">> "AS IS" AND ANY <<var;match="EXPRESS|EXPRESSED">> OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var;name="holder">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN
IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
<<beginOptional>>3.<<endOptional>> Neither the name of <<var;name="holder">> nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission.
"""

_ISC_TEXT = """
Permission to use, copy, modify, <<var;match="and|and/or">> distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name="holder">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;name="holder">> BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_APACHE_NOTICE = f"""
{_GRANT} {_TERMS_OF} the Apache License, <<beginOptional>>Version<<endOptional>> 2.0
<<beginOptional>>(the "License"); you may not use this <<var;name="work";words="2">> except in compliance with the
License.<<endOptional>>
"""

_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, <<var;match="v.|version">> 2.0.
"""

# Short labels mapped to the spelled-out names of the licenses in each family.
_GNU_LICENSES = {
    "gpl-2.0": ("General", "2"),
    "gpl-3.0": ("General", "3"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3.0": ("Lesser General", "3"),
    "agpl-3.0": ("Affero General", "3"),
}
_CREATIVE_COMMONS_LICENSES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    Template("mit", MENTION, "MIT License"),
    Template("apache", MENTION, "Apache License"),
    Template("gpl", MENTION, "General Public License"),
    Template("mit", NOTICE, f"{_GRANT} {_TERMS_OF} the MIT License"),
    Template("mit", FULL_TEXT, _MIT_TEXT),
    Template("bsd-2-clause", FULL_TEXT, _BSD_TEXT.format(third_clause="")),
    Template(
        "bsd-3-clause", FULL_TEXT, _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE)
    ),
    Template("isc", FULL_TEXT, _ISC_TEXT),
    Template("apache-2.0", NOTICE, _APACHE_NOTICE),
    Template("mpl-2.0", NOTICE, _MOZILLA_NOTICE),
    *[
        Template(
            label,
            NOTICE,
            f"under {_TERMS_OF} the GNU {name} Public License "
            "<<beginOptional>>as published by the Free Software Foundation<<endOptional>>, "
            f'<<beginOptional>>either<<endOptional>> <<var;match="version {version}|v{version}">>',
        )
        for label, (name, version) in _GNU_LICENSES.items()
    ],
    *[
        Template(
            f"{label}-4.0",
            NOTICE,
            f'<<var;name="title";match="{label}|Creative Commons {name}">> 4.0',
        )
        for label, name in _CREATIVE_COMMONS_LICENSES.items()
    ],
    Template("cc0-1.0", NOTICE, "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    Template(
        "unlicense",
        NOTICE,
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "all-rights-reserved",
        NOTICE,
        '<<beginOptional>>Copyright <<var;name="holder">><<endOptional>> All rights reserved.',
    ),
)
