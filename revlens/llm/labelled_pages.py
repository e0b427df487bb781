"""Labelled web pages that the main-text model is trained on.

The pages are invented.  ``main`` on an element marks it and what it holds as
main text, ``other`` as anything else; the page as a whole starts as other.
``TEXT`` stands for a paragraph, ``SHORT`` for a few words.
"""

_ARTICLE = ("<h1>SHORT</h1><p>TEXT</p><p>TEXT</p><h2>SHORT</h2><p>TEXT</p><p>SHORT</p>"
            "<ul><li>SHORT</li><li>TEXT</li><li>SHORT</li></ul>")
_MENU = "<ul><li><a>SHORT</a></li><li><a>SHORT</a></li><li><a>SHORT</a></li></ul>"
_COMMENTS = "<h3>SHORT</h3><ol><li><p>TEXT</p></li><li><p>SHORT</p></li></ol>"

PAGES = [
    f"<body><nav>{_MENU}</nav><div class='ad'>SHORT</div><article main>{_ARTICLE}</article>"
    "<footer>SHORT</footer></body>",
    f"<body><header><h1>SHORT</h1><nav>{_MENU}</nav></header><main><article main>{_ARTICLE}"
    "<ul><li>TEXT</li><li>SHORT</li></ul></article></main><aside>"
    f"<h3>SHORT</h3>{_MENU}<p>TEXT</p></aside><footer><p>TEXT</p></footer></body>",
    f"<body><div id='header'><p>SHORT</p></div><div class='menu'>{_MENU}</div>"
    f"<div class='content' main>{_ARTICLE}</div><div class='sidebar'><p>TEXT</p>{_MENU}</div>"
    "<div id='footer'><p>SHORT</p></div></body>",
    f"<body><div class='cookie-notice'><p>TEXT</p></div><article main>{_ARTICLE}"
    "<div class='advert' other><p>TEXT</p></div><p>TEXT</p><aside other><p>TEXT</p></aside>"
    "<blockquote><p>TEXT</p></blockquote><form other><label>SHORT</label><p>SHORT</p></form>"
    f"<section class='comments' other>{_COMMENTS}</section></article><footer>SHORT</footer></body>",
    f"<body><div class='banner'>TEXT</div><main main>{_ARTICLE}<pre>TEXT</pre><table><tr>"
    f"<td>SHORT</td><td>SHORT</td></tr></table></main><section id='comments'>{_COMMENTS}</section>"
    f"<form><p>SHORT</p><p>TEXT</p></form><footer>{_MENU}<p>SHORT</p></footer></body>",
    f"<body><div><div class='post-body' main>{_ARTICLE}<div><p>TEXT</p></div></div>"
    f"<div class='comments'><div><p>TEXT</p></div><div><p>TEXT</p></div></div>"
    f"<div class='related'><h3>SHORT</h3>{_MENU}</div></div></body>",
    "<body main><p>TEXT</p><p>TEXT</p><p>TEXT</p></body>",
    "<body main><h1>SHORT</h1><p>TEXT</p></body>",
    "<body main>TEXT</body>",
    "<div main><p>TEXT</p></div>",
    "<div main><h1>SHORT</h1><p>TEXT</p><p>TEXT</p></div>",
    f"<body><header><h1>SHORT</h1><p>SHORT</p></header><div>{_MENU}</div><div main><div><h1>SHORT</h1>"
    "<div><p>TEXT</p><p>TEXT</p></div></div></div><footer><p>SHORT</p></footer></body>",
    f"<body><header><h1>SHORT</h1>{_MENU}</header><main main><section>{_ARTICLE}</section><section>"
    "<div><h2>SHORT</h2><p>TEXT</p></div></section></main><footer><div><p>TEXT</p></div></footer></body>",
    f"<body><div main><p>TEXT</p><p>TEXT</p><p>TEXT</p></div><div>{_MENU}</div>"
    "<div class='popup'><p>TEXT</p></div><div class='social'>SHORT</div></body>",
    f"<body><article main><header><h1>SHORT</h1></header><section><h2>SHORT</h2><p>TEXT</p>"
    f"<figure><figcaption>SHORT</figcaption></figure></section><section><p>TEXT</p></section>"
    f"<nav other>{_MENU}</nav><footer other><p>SHORT</p></footer></article></body>",
]
