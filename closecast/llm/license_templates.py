"""Reference text for detecting common licenses: license names, SPDX tags and standard notices."""

# (label, phrase) pairs for license names, matched wherever their words appear consecutively.
LICENSE_PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# (label, sentence) pairs for single-sentence license declarations.
_LICENSE_SENTENCES = (
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0 International"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "has waived all copyright and related or neighboring rights"),
    ("epl", "made available under the terms of the Eclipse Public License"),
    ("gpl", "under the terms of the GNU General Public License"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("rights-reserved", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# SPDX identifiers, labelled by their lowercase form. GNU identifiers also match with "-only" and "-or-later" suffixes.
_SPDX_IDS = (
    "0BSD",
    "AGPL-3.0",
    "Artistic-2.0",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "BSD-4-Clause",
    "BSL-1.0",
    "BUSL-1.1",
    "CDDL-1.0",
    "EPL-1.0",
    "EPL-2.0",
    "EUPL-1.2",
    "GFDL-1.2",
    "GFDL-1.3",
    "GPL-1.0",
    "GPL-2.0",
    "GPL-3.0",
    "ISC",
    "LGPL-2.0",
    "LGPL-2.1",
    "LGPL-3.0",
    "MPL-1.1",
    "MPL-2.0",
    "MS-PL",
    "OFL-1.1",
    "SSPL-1.0",
    "Unlicense",
    "Zlib",
)

# (label, SPDX identifier) pairs for Creative Commons licenses, whose labels are unversioned.
_CREATIVE_COMMONS_IDS = (
    ("cc-by", "CC-BY-3.0"),
    ("cc-by", "CC-BY-4.0"),
    ("cc-by-nc-nd", "CC-BY-NC-ND-4.0"),
    ("cc-by-nc-sa", "CC-BY-NC-SA-4.0"),
    ("cc0", "CC0-1.0"),
)

_SPDX_TAGS = tuple(
    (label, f"SPDX-License-Identifier: {spdx_id}")
    for label, spdx_id in (
        *((spdx_id.lower(), spdx_id) for spdx_id in _SPDX_IDS),
        *_CREATIVE_COMMONS_IDS,
    )
)

# Grant clause of the standard GNU header, followed by the (label, name, version) of each license that uses it.
_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)
_GNU_LICENSES = (
    ("agpl-3.0", "Affero General", "3"),
    ("gpl-2.0", "General", "2"),
    ("gpl-3.0", "General", "3"),
    ("lgpl-2.0", "Library General", "2"),
    ("lgpl-2.1", "Lesser General", "2.1"),
    ("lgpl-3.0", "Lesser General", "3"),
)

# Standard notice of the GNU Free Documentation License.
_GFDL_GRANT = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
    "Documentation License, Version {version} or any later version published by the Free Software Foundation"
)

# Conditions common to the BSD licenses, followed by the third (non-endorsement) clause.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_NO_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

# (label, notice) pairs for standard file header notices.
_LICENSE_NOTICES = (
    *(
        (label, _GNU_GRANT.format(name=name, version=version))
        for label, name, version in _GNU_LICENSES
    ),
    *(
        (f"gfdl-{version}", _GFDL_GRANT.format(version=version))
        for version in ("1.2", "1.3")
    ),
    (
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("bsd-2-clause", _BSD_CONDITIONS),
    ("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT}"),
    ("bsl-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "mpl-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License.",
    ),
    (
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this "
        "software must not be misrepresented; you must not claim that you wrote the original software.",
    ),
)

# (label, template) pairs. A template matches when a text block contains most of its tokens.
LICENSE_TEMPLATES = (*_LICENSE_SENTENCES, *_SPDX_TAGS, *_LICENSE_NOTICES)
