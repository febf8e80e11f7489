"""Notices, standard headers and texts of common licences, as (licence, text) pairs.

Short licences are held whole.  Long ones are told by their title and opening words,
which no other licence shares.
"""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

# Clauses are not numbered here, as many copies have bullets.
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

_FSF = "Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>"
_BOSTON = "Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at"""


def _gnu(licence: str, name: str, short: str, version: str, dated: str) -> list[tuple[str, str]]:
    """Notices, headers and the opening of a licence of the GNU family."""
    terms = "is free software: you can redistribute it and/or modify it under the terms of the"
    founded = "as published by the Free Software Foundation"
    return [(licence, text) for text in (
        f"This work is licensed under the {name}, version {version}.",
        f"Licensed under the {name}, version {version}.",
        f"Licensed under the {name} v{version}.",
        f"Licensed under {short}-{version}.",
        f"Licensed under the {short}v{version}.",
        f"This program {terms} {name} {founded}, either version {version} of the License, or (at your option) any later version.",
        f"This program {terms} {name} {founded}, version {version} of the License.",
        f"This program {terms} {name} version {version} {founded}.",
        f"{name} Version {version}, {dated} Everyone is permitted to copy and distribute "
        "verbatim copies of this license document, but changing it is not allowed.",
    )]


def _creative_commons(kind: str, name: str) -> list[tuple[str, str]]:
    public = f"Creative Commons {name} 4.0 International Public License"
    return [(f"CC-{kind}-4.0", text) for text in (
        f"Licensed under CC {kind} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"{public} By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
        f"conditions of this {public} (\"Public License\").",
    )]


TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\"); you may not "
                   "use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                   "REPRODUCTION, AND DISTRIBUTION"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT[:_MIT.index(", including")]),
    ("MIT", _MIT),
    ("NCSA", _MIT[:_MIT.index(", including")].replace("deal in", "deal with")),
    ("BSD-2-Clause", "Released under the 2-clause BSD License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", "Released under the 3-clause BSD License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_NAMES} {_BSD_DISCLAIMER}"),
    *_gnu("GPL-2.0", "GNU General Public License", "GPL", "2", f"June 1991 Copyright (C) 1989, 1991 {_BOSTON}"),
    *_gnu("GPL-3.0", "GNU General Public License", "GPL", "3", f"29 June 2007 {_FSF}"),
    *_gnu("LGPL-2.0", "GNU Library General Public License", "LGPL", "2", f"June 1991 Copyright (C) 1991 {_BOSTON}"),
    *_gnu("LGPL-2.1", "GNU Lesser General Public License", "LGPL", "2.1", f"February 1999 Copyright (C) 1991, 1999 {_BOSTON}"),
    *_gnu("LGPL-3.0", "GNU Lesser General Public License", "LGPL", "3", f"29 June 2007 {_FSF}"),
    *_gnu("AGPL-3.0", "GNU Affero General Public License", "AGPL", "3", f"19 November 2007 {_FSF}"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity "
                "that creates, contributes to the creation of, or owns Covered Software."),
    *_creative_commons("BY", "Attribution"),
    *_creative_commons("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons("BY-NC", "Attribution-NonCommercial"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT "
                "PROVIDE LEGAL SERVICES."),
)
