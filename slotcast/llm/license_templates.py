"""Templates for detecting common licenses by name or by standard notice."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern that identifies the license ``label``.

    Without an ``anchor``, all words must match consecutively. With one, the text is fuzzy-matched,
    but the anchor, which distinguishes it from similar notices, must match exactly.
    """

    label: str
    text: str
    anchor: str | None = None


BASE_PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

MORE_PHRASES = (
    Template("lgpl", "lesser general public license"),
    Template("agpl", "affero general public license"),
    Template("mpl", "mozilla public license"),
    Template("epl", "eclipse public license"),
    Template("bsd", "bsd license"),
    Template("cc-by", "creative commons attribution"),
    Template("cc-by", "cc by 4.0"),
    Template("cc-by-sa", "cc by-sa"),
    Template("cc-by-nc", "cc by-nc"),
    Template("cc-by-nd", "cc by-nd"),
    Template("cc0", "cc0 1.0"),
    Template("all-rights-reserved", "all rights reserved"),
)

NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
        anchor="free of charge",
    ),
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
        anchor="Apache",
    ),
    Template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
        anchor="GNU",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source
        code must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
        anchor="source and binary forms",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
        anchor="with or without fee",
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at""",
        anchor="Source Code Form",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
        anchor="unencumbered",
    ),
)

TEMPLATES = BASE_PHRASES + MORE_PHRASES + NOTICES
