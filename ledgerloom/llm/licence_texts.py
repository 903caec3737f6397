"""Training data for the licence scanner: notices for each licence family, and hard negatives."""

# Common licence names by family. Each name is used as a template on its own and is also
# substituted into ``NOTICE_TEMPLATES``.
LICENCE_NAMES = {
    "MIT": ["MIT License", "SPDX-License-Identifier: MIT"],
    "Apache": ["Apache License, Version 2.0", "Apache License", "Apache-2.0"],
    "BSD": ["BSD License", "BSD 3-Clause", "BSD 2-Clause", "BSD-style license"],
    "ISC": ["ISC License", "SPDX-License-Identifier: ISC"],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"],
    "GFDL": ["GNU Free Documentation License", "GFDL-1.3"],
    "MPL": ["Mozilla Public License", "MPL-2.0"],
    "EPL": ["Eclipse Public License", "EPL-2.0"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International",
    ],
    "CC-BY-SA": ["CC BY-SA 4.0", "CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "public-domain": ["CC0 1.0", "Public Domain Dedication", "Unlicense"],
}

# Generic licence notices that are not specific to any family.
NOTICE_TEMPLATES = [
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}, version 3.",
    "This work is licensed under a {} 4.0 International License.",
    "Copyright (c) 2020 the authors, distributed under the terms of the {}, see the LICENSE file.",
]

# Excerpts from the licence texts and their standard notices.
LICENCE_PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "GFDL": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "dedicated to the public domain",
        "released into the public domain",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright (c) 2020 the authors. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ],
}

# Negative examples: ordinary sentences that share vocabulary with licence notices.
HARD_NEGATIVES = [
    "You may not drive without a license.",
    "The general public is free to use this library.",
    "The hotel is licensed under the law of the state, and all rooms are reserved.",
    "Licensed under the terms of a separate agreement.",
    "This work is licensed under our own license, version 2.0.",
    "All people have the same rights under international law.",
    "The team from MIT released version 3.0 of the software.",
    "Permission is granted to any person in writing, free of charge.",
    "The Apache server and the Mozilla browser run on a GNU or BSD system.",
    "The eclipse was seen by the public.",
    "A creative work was published by the foundation without attribution.",
    "Send a copy of this document by mail and cc the authors.",
    "The source code of this program is available in the following file.",
    "This domain is subject to the terms and conditions in the notice above.",
    "Copyright law is hard to modify.",
    "Sie kommt mit allen, die Rechte haben.",
]
