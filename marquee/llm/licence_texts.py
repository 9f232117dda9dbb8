"""Reference texts used to detect public licences."""

# Names and aliases of each licence family.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "Apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache-2.0",
    ],
    "BSD": [
        "BSD License",
        "New BSD License",
        "Simplified BSD License",
        "BSD-3-Clause",
        "BSD-2-Clause",
    ],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ],
    "GPL": [
        "GNU General Public License",
        "GNU GPL, version 2",
        "GNU GPL",
        "GPL v2",
        "GPL",
        "GPL-3.0",
        "GPLv3",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ],
    "MIT": ["MIT License", "MIT Licence", "Expat License", "MIT"],
    "MPL": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "public-domain": ["CC0", "CC0 1.0 Universal", "Unlicense", "Creative Commons Zero"],
}

# Characteristic passages from each family's licence text or standard header.
PASSAGES = {
    "AGPL": [
        "your modified version must prominently offer all users interacting with it remotely through a computer "
        "network an opportunity to receive the Corresponding Source of your version"
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version."
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced or transmitted in any form without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "has waived all copyright and related or neighboring rights to this work",
    ],
}

# Common notice sentences, with a placeholder for the licence name.
NOTICE_TEMPLATES = [
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {} license.",
    "This project is made available under the {}; see the LICENSE file for details.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "Copyright (c) 2019 the authors. Published under {}.",
    "Except where otherwise noted, content on this site is licensed under {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
]

# Licences outside the known families, used as examples of the "unknown" class.
OTHER_NAMES = [
    "Academic Free License 3.0",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Business Source License 1.1",
    "Common Development and Distribution License",
    "Eclipse Public License 2.0",
    "Educational Community License, Version 2.0",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "ISC License",
    "LaTeX Project Public License",
    "Open Database License",
    "Open Government Licence v3.0",
    "PostgreSQL License",
    "SIL Open Font License",
    "zlib License",
]

# Synthetic sentences that share vocabulary with licence notices but neither grant nor reserve rights.
HARD_NEGATIVES = [
    "She studied at MIT and later taught there.",
    "Er kam mit dem Zug und blieb mit uns in der Stadt.",
    "The Apache server was restarted after the update to version 2.0.",
    "His driving license expired last year.",
    "All seats are reserved for members.",
    "The general public was not told.",
    "All people have equal rights under the law.",
    "The prisoner was released under supervision.",
    "Please cc me on the reply, by 4 at the latest.",
    "This work is hard, and the project is under review.",
    "The restaurant is licensed to serve wine.",
    "The software is free of charge for the first month.",
    "The library is open to the public, and copies of this file are available.",
    "The House of Commons debated the creative industries.",
]
