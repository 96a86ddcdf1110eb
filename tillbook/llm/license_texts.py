"""Published license notices: what authors put into files to name or grant a license."""

from __future__ import annotations

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    " 3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission."
)


def _gnu(name: str, version: str, later: bool) -> str:
    """The header that the GNU licenses ask for, for one version only or also for later ones."""
    terms = (
        f"either version {version} of the License, or (at your option) any later version."
        if later
        else f"version {version} of the License."
    )
    return (
        f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation; {terms} "
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
    )


_GNU = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported"}

#: By SPDX identifier and form.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT (full)": (
        f"{_MIT_GRANT}, subject to the following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."
    ),
    "MIT-0 (full)": f"{_MIT_GRANT}.",
    "ISC (full)": f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.",
    "0BSD (full)": f"{_ISC_GRANT}.",
    "Apache-2.0 (header)": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "BSD-3-Clause (header)": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "BSD-2-Clause (full)": _BSD_GRANT,
    "BSD-3-Clause (full)": f"{_BSD_GRANT} 3. {_BSD_ENDORSEMENT}",
    "BSD-4-Clause (full)": f"{_BSD_GRANT}{_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT}",
    **{f"{spdx}-only (header)": _gnu(name, version, later=False) for spdx, (name, version) in _GNU.items()},
    **{f"{spdx}-or-later (header)": _gnu(name, version, later=True) for spdx, (name, version) in _GNU.items()},
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "GFDL-1.3 (header)": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.3 "
        "or any later version published by the Free Software Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts."
    ),
    "MPL-1.1 (header)": (
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"
    ),
    "MPL-2.0 (header)": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "EPL-1.0 (header)": (
        "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
        "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"
    ),
    "EPL-2.0 (header)": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/"
    ),
    "CDDL-1.0 (header)": (
        'The contents of this file are subject to the terms of the Common Development and Distribution License (the "License"). '
        "You may not use this file except in compliance with the License."
    ),
    "EUPL-1.2 (header)": "Licensed under the European Union Public Licence (EUPL), Version 1.2.",
    "BSL-1.0 (header)": (
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "http://www.boost.org/LICENSE_1_0.txt)"
    ),
    "Zlib (full)": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not "
        "be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in "
        "the product documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must "
        "not be misrepresented as being the original software. 3. This notice may not be removed or altered from any source distribution."
    ),
    "Unlicense (full)": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
    ),
    "PostgreSQL (full)": (
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written "
        "agreement is hereby granted, provided that the above copyright notice and this paragraph and the following two paragraphs appear in all copies."
    ),
    "OFL-1.1 (header)": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "Artistic-2.0": "Licensed under the Artistic License 2.0.",
    "WTFPL (full)": (
        "This program is free software. It comes without any warranty, to the extent permitted by applicable law. You can redistribute it and/or "
        "modify it under the terms of the Do What The Fuck You Want To Public License, Version 2, as published by Sam Hocevar."
    ),
    "CC0-1.0": "Licensed under CC0 1.0 Universal.",
    "CC0-1.0 (header)": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."
    ),
    **{f"CC-{kind}-{version}": f"Licensed under CC {kind} {version}." for version in _CREATIVE_COMMONS_VERSIONS for kind in _CREATIVE_COMMONS},
    **{
        f"CC-{kind}-{version} (header)": f"This work is licensed under a Creative Commons {name} {version} {scope} License."
        for version, scope in _CREATIVE_COMMONS_VERSIONS.items()
        for kind, name in _CREATIVE_COMMONS.items()
    },
}
