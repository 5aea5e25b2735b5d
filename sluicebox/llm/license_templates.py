"""Licence text templates used to train the licence classifier."""

# Common phrasings that declare a licence by name.
PHRASINGS = (
    "licensed under {}",
    "licensed under the {}",
    "licensed under a {}",
    "released under {}",
    "under the {} license",
    "under the {} licence",
    "under a {} license",
    "the terms of the {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Names and SPDX identifiers by licence family. Versions are not enumerated, as they do not change the family.
NAMES = {
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"),
    "Apache": ("Apache License", "Apache Software License", "Apache-2.0", "Apache"),
    "BSD": ("BSD", "BSD-2-Clause", "BSD-3-Clause", "3-clause BSD", "BSD-style"),
    "CC-BY": ("CC BY", "Creative Commons Attribution"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
    ),
    "EPL": ("Eclipse Public License", "EPL"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
    "ISC": ("ISC",),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL",
    ),
    "MIT": ("MIT", "Expat"),
    "MPL": ("Mozilla Public License", "MPL"),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
}

# Excerpts from the licence texts and their standard notices.
PASSAGES = {
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "MPL": (
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means "
        "without the prior written permission of the publisher.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "released into the public domain",
        "dedicated to the public domain",
    ),
}

# Synthetic sentences that share vocabulary with the templates but grant no licence in these families.
HARD_NEGATIVES = (
    "She renewed her driving license under the new rules.",
    "The restaurant is licensed under the terms of the city's liquor act.",
    "He studied at MIT and later taught there.",
    "The Apache server writes a log of all requests.",
    "The general public may use the library free of charge.",
    "All seats are reserved, and human rights are on the agenda.",
    "The prisoner was released under supervision.",
    "Permission to use the hall is granted without fee.",
    "The creative team met in the House of Commons.",
    "A copy of this software runs on BSD and GNU systems.",
    "The domain is open to the public.",
    "Send a copy of the file by mail, and cc the publisher.",
    "This work is licensed under the Harbour Community License, version 2.",
    "License: see the enclosed file.",
    "SPDX-License-Identifier: LicenseRef-Custom",
)

# Boilerplate that surrounds a licence notice without identifying its family.
CONTEXT_PHRASES = (
    "This work is",
    "This project is",
    "The source code is available",
    "This program is free software: you can redistribute it and/or modify it under",
    "Copyright (c) the authors.",
    "Distributed",
    "License.",
    "version 2.0",
    "version 3 or later",
    "4.0 International License",
    "as published by the Free Software Foundation.",
    "See the LICENSE file for details.",
)

TEMPLATES = {
    family: (
        *(
            phrasing.format(name)
            for name in NAMES.get(family, ())
            for phrasing in PHRASINGS
        ),
        *PASSAGES.get(family, ()),
    )
    for family in sorted(NAMES.keys() | PASSAGES.keys())
}
