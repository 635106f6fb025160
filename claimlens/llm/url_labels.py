"""A small table of URLs labelled by hand, for the classifier of ``url_filter``.

The hosts are made up.  Both labels have the same kinds of top-level domains, subdomains, languages and page names, so that what
a host or path is about tells them apart.
"""

from __future__ import annotations

ALLOWED = """
http://www.riverside-library.org/en/1204 https://blog.greenfield.net/de/77.html http://northtown-school.com/en/about https://m.dailyherald.com/en/5531/
https://www.bakery-miller.net/de/812 http://museum-harbour.org/fr/33 https://cityhospital.org/en/visitors http://gardening.example.net/en/4410.html
https://www.oldbridge.com/es/903 http://blog.teacherscorner.org/en/218/ https://weather-station.net/de/6120 http://m.trainhistory.com/fr/4471
https://www.physics-notes.org/en/2093.html http://thornhill.net/en/310 https://blog.thandor.com/en/9021 http://www.therapycentre.org/en/52
https://ethnology.net/de/1180/ http://m.theatre-north.com/fr/7250 https://www.motherhood.org/es/641 http://weathering.com/en/8133
https://stationery.net/en/2716 http://blog.nationalpark.org/en/9340.html https://www.translation-guild.com/de/455 http://auctionhouse.net/fr/1902
https://m.essexcouncil.org/en/7003 http://www.hotelandersen.com/de/38/ https://recipes.example.com/en/6642 http://blog.woodwork.net/es/2875
https://www.astronomers.org/en/1599 http://localnews.example.org/de/8426.html https://chessclub.com/en/371 http://m.birdwatch.net/en/5908
https://www.pharmacy-council.org/en/guidelines http://blog.adultlearning.org/en/4127 https://winterhiking.com/de/6391 http://www.betterreading.net/en/250
https://linguistics.example.org/fr/7764/ http://m.farmersmarket.com/en/9915 https://www.tracksandtrails.net/de/1343 http://openstreetplans.org/es/5080
https://blog.softwaredesign.com/en/2468 http://www.sailing-school.net/fr/8059.html https://m.communitychoir.org/en/613 http://historyofmedicine.com/en/3722
https://www.handball-union.net/de/4896 http://blog.freelance-writers.com/en/7177 https://volunteers.example.net/es/921/ http://www.housingadvice.org/en/6254
https://thinking.net/en/1037 http://m.anthem.com/de/5319 https://www.orchard.org/fr/2640 http://blog.shoreline.net/en/8888
https://www.mathematics.com/en/402.html http://thesis-archive.org/de/7431 https://m.cinema-review.net/en/1986 http://www.cyclingroutes.com/es/3555
https://www.northern-theatre.net/en/1311 http://thatcher.org/de/78.html https://blog.thesaurus.com/en/about
http://m.institution.example.org/en/5602/ https://nationwide.example.com/de/840 http://www.stationroad.net/fr/35
https://therapist.org/en/visitors http://blog.thinktank.com/en/4502.html https://m.thistle.net/es/917 http://www.threshold.org/en/226/
https://athens.example.com/de/6207 http://www.ithaca.net/fr/4538 https://blog.notable.org/en/2110.html http://m.vegetable.com/en/318
https://tableware.example.net/en/9104 http://www.another.com/en/57 https://brother.org/de/1203/ http://blog.feather.net/fr/7319
https://m.leather.com/es/655 http://www.healthful.org/en/8207 https://southend.example.net/en/2781 http://wheatfield.com/en/9418.html
https://blog.nothing.org/de/463 http://m.something.net/fr/1948 https://www.anything.example.com/en/7096 http://father-and-son.org/de/41/
https://thermal.net/en/6710 http://blog.thirty.com/es/2904 https://m.thousand.org/en/1633 http://www.thunder.net/de/8511.html
https://education.example.org/en/385 http://blog.tradition.com/en/5977 https://m.fashion.net/en/guidelines http://www.mission.org/en/4209
https://hanover.com/de/6466 http://interest.example.net/en/261 https://blog.erinsgarden.org/fr/7842/ http://m.singers.com/en/9987
https://www.inland.net/de/1370 http://andes.org/es/5144 https://blog.ringroad.com/en/2517 http://m.winterton.net/fr/8130.html
https://www.windmill.example.org/en/629 http://freedom.com/en/3791 https://blog.freeport.net/de/4950 http://m.betterton.org/en/7254
https://www.alphabet.com/es/936/ http://castle.net/en/6318 https://blog.addison.org/en/1062 http://m.padlock.com/de/5388
https://www.spanish.example.net/fr/2699 http://farmhouse.org/en/8967 https://blog.shelter.com/en/411.html http://m.shanty.net/de/7519
https://www.whistle.org/en/2023 http://whale.example.com/es/3610
"""

BLOCKED = """
http://www.royal-casino.org/en/1311 https://blog.casino-bonus.net/de/78.html http://casinoslots.com/en/about https://m.online-casino.com/en/5602/
https://www.win-jackpot.net/de/840 http://big-win-slots.org/fr/35 https://winmoney.org/en/visitors http://lucky-win.example.net/en/4502.html
https://www.sportbets.com/es/917 http://blog.bets-today.org/en/226/ https://best-bets.net/de/6207 http://m.betting-tips.com/fr/4538
https://www.free-spins.org/en/2110.html http://free-money.net/en/318 https://blog.free-iphone.com/en/9104 http://www.pokerchips.org/en/57
https://diet-pills.net/de/1203/ http://m.pills-online.com/fr/7319 https://www.buy-pills.org/es/655 http://cheap-viagra.com/en/8207
https://cheap-meds.net/en/2781 http://blog.cheap-watches.org/en/9418.html https://www.replica-bags.com/de/463 http://viagra-shop.net/fr/1948
https://m.adult-cams.org/en/7096 http://www.adult-video.com/de/41/ https://adult-dating.example.com/en/6710 http://blog.xxx-video.net/es/2904
https://www.sex-chat.org/en/1633 http://hot-porn.example.org/de/8511.html https://porn-tube.com/en/385 http://m.nude-cams.net/en/5977
https://www.ads-server.org/en/guidelines http://blog.popup-ads.org/en/4209 https://ads-click.com/de/6466 http://www.click-track.net/en/261
https://track-pixel.example.org/fr/7842/ http://m.adserver-track.com/en/9987 https://www.spam-links.net/de/1370 http://link-farm.org/es/5144
https://blog.spam-mailer.com/en/2517 http://www.seo-link-farm.net/fr/8130.html https://m.content-farm.org/en/629 http://payday-loans.com/en/3791
https://www.fast-loans.net/de/4950 http://blog.crypto-doubler.com/en/7254 https://malware-download.example.net/es/936/ http://www.phishing-login.org/en/6318
https://cracked-keys.net/en/1062 http://m.warez-download.com/de/5388 https://www.keygen-crack.org/fr/2699 http://blog.get-rich-quick.net/en/8967
https://www.miracle-cure.com/en/411.html http://essay-mill.org/de/7519 https://m.fake-passports.net/en/2023 http://www.buy-followers.com/es/3610
http://www.riverside-library.org/en/casino/1204 https://m.dailyherald.com/en/free-money/5531/
http://gardening.example.net/de/viagra/4410.html https://www.oldbridge.com/es/online-poker/903
http://localnews.example.org/fr/porn/8426.html https://chessclub.com/en/betting/371
https://bets.example.net/en/1204 http://www.topbets.com/de/77.html https://m.sure-bets.org/en/about
http://football-bets.example.org/en/5531/ https://blog.horse-bets.net/de/812 http://www.free-slots.com/fr/33
https://free-poker.example.org/en/visitors http://m.free-chips.net/en/4410.html https://free-coins.com/es/903
http://blog.free-gifts.org/en/218/ https://www.free-prizes.example.com/de/6120 http://m.adult-shop.com/fr/4471
https://adult-chat.net/en/2093.html http://www.adult.example.org/en/310 https://blog.adult-pics.com/en/9021 http://m.adult-films.net/en/52
https://casino.example.com/de/1180/ http://www.vip-casino.net/fr/7250 https://blog.casino-club.org/es/641 http://m.sleep-pills.com/en/8133
https://pills.example.net/en/2716 http://www.miracle-pills.org/en/9340.html https://ads.example.com/de/455
http://blog.ads-network.net/fr/1902 https://m.track-ads.org/en/7003 http://www.spam.example.net/de/38/ https://spam-blog.com/en/6642
http://blog.comment-spam.org/es/2875 https://m.click-farm.net/en/1599 http://www.like-farm.com/de/8426.html https://xxx.example.org/en/371
http://m.porn.example.net/en/5908
"""


def labelled_urls() -> list[tuple[str, int]]:
    """Each URL with 1 if it should be blocked, else 0."""
    return [(url, blocked) for blocked, urls in enumerate((ALLOWED, BLOCKED)) for url in urls.split()]
