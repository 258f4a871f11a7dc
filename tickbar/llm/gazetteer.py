"""Common personal names and well-known places, for telling personal data from other text."""

FIRST_NAMES = frozenset("""
Aaron Abigail Adam Ahmed Alan Albert Alexander Alexis Ali Alice Amanda Amber Amy Ana Andrea Andreas Andrew Angela Ann
Anna Anthony Antonio Arthur Ashley Austin Barbara Benjamin Betty Beverly Billy Bobby Brandon Brenda Brian Brittany
Bruce Bryan Carl Carlos Carmen Carol Carolyn Catherine Charles Charlotte Cheryl Christian Christina Christine
Christopher Cynthia Daniel Danielle David Deborah Debra Denise Dennis Diana Diane Donald Donna Doris Dorothy Douglas
Dylan Edward Elijah Elizabeth Emily Emma Eric Ethan Eugene Evelyn Fatima Frances Francesca Francisco Frank Gabriel
Gary George Gerald Giovanni Giulia Giuseppe Gloria Grace Gregory Hannah Hans Harold Heather Heike Helen Henry Hiroshi
Isabel Isabella Isabelle Ivan Jack Jacob Jacqueline Jacques James Janet Janice Jason Javier Jean Jeffrey Jennifer
Jeremy Jerry Jesse Jessica Joan Joe John Johnny Jonathan Jordan Jose Joseph Joshua Joyce Juan Judith Judy Julia Julie
Justin Jürgen Karen Katherine Kathleen Kathryn Kayla Keith Kelly Kenneth Kevin Kimberly Klaus Kyle Larry Laura Lauren
Lawrence Linda Lisa Logan Lori Louis Luca Lucía Madison Manuel Marco Margaret Maria Marie Marilyn Mark Martha Mary
Matthew Megan Melissa Michael Michelle Miguel Mohammed Monika Nancy Natalie Natasha Nathalie Nathan Nicholas Nicole
Noah Olga Olivia Omar Pamela Patricia Patrick Paul Peter Petra Philip Philippe Pierre Pilar Priya Rachel Rahul Ralph
Randy Raymond Rebecca Richard Robert Roger Ronald Roy Russell Ruth Ryan Sabine Samantha Samuel Sandra Sara Sarah Scott
Sean Sergei Sharon Shirley Sophia Stefan Stephanie Stephen Steven Susan Sylvie Teresa Terry Theresa Thomas Timothy
Tyler Ursula Victoria Vincent Virginia Walter Wayne Wei William Willie Wolfgang Yuki Zachary
""".split())

SURNAMES = frozenset("""
Adams Allen Alvarez Anderson Bailey Baker Becker Bennett Bernard Bianchi Brooks Brown Campbell Carter Castillo Chavez
Chen Clark Collins Cook Cooper Cox Cruz Davis Diaz Dubois Durand Edwards Evans Fernández Ferrari Fischer Flores Foster
Garcia Gomez Gonzalez Gray Green Gutierrez Hall Harris Hernandez Hill Hoffmann Howard Hughes Ivanov Jackson Jimenez
Johnson Jones Kelly Khan Kim King Kumar Laurent Lee Lewis Long Lopez Martin Martinez Mendoza Meyer Miller Mitchell
Moore Morales Moreau Morgan Morris Murphy Myers Müller Nelson Nguyen Ortiz Parker Patel Perez Peterson Petrov Phillips
Price Ramirez Ramos Reed Reyes Richardson Rivera Roberts Robinson Rodriguez Rogers Ross Rossi Ruiz Russo Sanchez
Sanders Sato Schmidt Schneider Schulz Scott Singh Smith Stewart Suzuki Tanaka Taylor Thomas Thompson Torres Turner
Wagner Walker Wang Ward Watson Weber White Williams Wilson Wood Wright Young Zhang
""".split())

PLACES = frozenset(" ".join("""
Abidjan; Adak; Adelaide; Afghanistan; Albania; Algeria; Algiers; Almaty; Amman; Anadyr; Anchorage; Andorra; Angola;
Anguilla; Antarctica; Aqtau; Aqtobe; Araguaina; Argentina; Armenia; Aruba; Ashgabat; Astrakhan; Asuncion; Athens;
Atlanta; Atyrau; Australia; Austria; Azerbaijan; Baghdad; Bahamas; Bahia; Bahia Banderas; Bahrain; Baku; Bangalore;
Bangkok; Bangladesh; Barbados; Barcelona; Barnaul; Beijing; Beirut; Belarus; Belem; Belgium; Belgrade; Belize; Benin;
Berlin; Bermuda; Bhutan; Birmingham; Bishkek; Bissau; Boa Vista; Bogota; Boise; Bolivia; Boston; Botswana; Bouvet
Island; Brazil; Brisbane; Broken Hill; Brunei; Brussels; Bucharest; Budapest; Bulgaria; Burkina Faso; Burundi; Cairo;
California; Cambodia; Cambridge Bay; Cameroon; Campo Grande; Canada; Cancun; Cape Verde; Caracas; Caribbean NL;
Casablanca; Cayenne; Cayman Islands; Ceuta; Chad; Chicago; Chihuahua; Chile; China; Chisinau; Chita; Christmas Island;
Ciudad Juarez; Cologne; Colombia; Colombo; Comoros; Cook Islands; Costa Rica; Coyhaique; Croatia; Cuba; Cuiaba;
Curaçao; Cyprus; Czech Republic; Dallas; Damascus; Danmarkshavn; Darwin; Dawson; Dawson Creek; Delhi; Denmark; Denver;
Detroit; Dhaka; Dili; Djibouti; Dominica; Dominican Republic; Dubai; Dublin; Dushanbe; East Timor; Ecuador; Edinburgh;
Edmonton; Egypt; Eirunepe; El Aaiun; El Salvador; England; Equatorial Guinea; Eritrea; Estonia; Ethiopia; Eucla;
Falkland Islands; Famagusta; Faroe Islands; Fiji; Finland; Florida; Fort Nelson; Fortaleza; France; Frankfurt; French
Guiana; French Polynesia; Gabon; Gambia; Gaza; Geneva; Georgia; Germany; Ghana; Gibraltar; Glace Bay; Glasgow; Goose
Bay; Grand Turk; Greece; Greenland; Grenada; Guadeloupe; Guam; Guatemala; Guayaquil; Guernsey; Guinea; Guyana; Haiti;
Halifax; Hamburg; Havana; Hebron; Helsinki; Hermosillo; Ho Chi Minh; Hobart; Honduras; Hong Kong; Houston; Hovd;
Hungary; Iceland; India; Indonesia; Inuvik; Iqaluit; Iran; Iraq; Ireland; Irkutsk; Israel; Istanbul; Italy; Jakarta;
Jamaica; Japan; Jayapura; Jersey; Jerusalem; Johannesburg; Jordan; Juba; Juneau; Kabul; Kaliningrad; Kamchatka;
Karachi; Kathmandu; Kazakhstan; Kenya; Khandyga; Khartoum; Kiribati; Kirov; Kolkata; Krasnoyarsk; Kuching; Kuwait;
Kyiv; Kyrgyzstan; La Paz; Lagos; Laos; Latvia; Lebanon; Lesotho; Liberia; Libya; Liechtenstein; Lima; Lindeman;
Lisbon; Lithuania; Liverpool; London; Lord Howe; Los Angeles; Luxembourg; Lyon; Macau; Maceio; Madagascar; Madrid;
Magadan; Makassar; Malawi; Malaysia; Maldives; Mali; Malta; Managua; Manaus; Manchester; Manila; Maputo; Marseille;
Marshall Islands; Martinique; Matamoros; Mauritania; Mauritius; Mayotte; Mazatlan; Melbourne; Menominee; Merida;
Metlakatla; Mexico; Mexico City; Miami; Micronesia; Milan; Minsk; Miquelon; Moldova; Monaco; Moncton; Mongolia;
Monrovia; Montenegro; Monterrey; Montevideo; Montreal; Montserrat; Morocco; Moscow; Mozambique; Mumbai; Munich;
Nairobi; Namibia; Naples; Nauru; Ndjamena; Nepal; Netherlands; New Caledonia; New York; New Zealand; Nicaragua;
Nicosia; Niger; Nigeria; Niue; Nome; Norfolk Island; Noronha; North Macedonia; Norway; Novokuznetsk; Novosibirsk;
Nuuk; Ojinaga; Oman; Omsk; Oral; Osaka; Pakistan; Palau; Palestine; Panama; Paraguay; Paramaribo; Paris; Perth; Peru;
Philadelphia; Philippines; Phoenix; Pitcairn; Poland; Pontianak; Port-au-Prince; Porto Velho; Portugal; Prague; Puerto
Rico; Punta Arenas; Pyongyang; Qatar; Qostanay; Qyzylorda; Rankin Inlet; Recife; Regina; Resolute; Riga; Rio Branco;
Rio de Janeiro; Riyadh; Romania; Rome; Russia; Rwanda; Réunion; Sakhalin; Samara; Samarkand; San Diego; San Francisco;
San Marino; Santarem; Santiago; Santo Domingo; Sao Paulo; Sao Tome; Saratov; Saudi Arabia; Scoresbysund; Scotland;
Seattle; Senegal; Seoul; Serbia; Seville; Seychelles; Shanghai; Sierra Leone; Simferopol; Singapore; Sitka; Slovakia;
Slovenia; Sofia; Solomon Islands; Somalia; South Africa; South Sudan; Spain; Srednekolymsk; Sri Lanka; St Barthelemy;
St Helena; St Johns; St Lucia; St Vincent; Sudan; Suriname; Sweden; Swift Current; Switzerland; Sydney; Syria; Taipei;
Taiwan; Tajikistan; Tallinn; Tanzania; Tashkent; Tbilisi; Tegucigalpa; Tehran; Texas; Thailand; Thimphu; Thule;
Tijuana; Tirane; Togo; Tokelau; Tokyo; Tomsk; Tonga; Toronto; Tripoli; Tunis; Tunisia; Turkey; Turkmenistan; Tuvalu;
Uganda; Ukraine; Ulaanbaatar; Ulyanovsk; United Kingdom; United States; Uruguay; Urumqi; Ust-Nera; Uzbekistan;
Valencia; Vancouver; Vanuatu; Vatican City; Venezuela; Vienna; Vietnam; Vilnius; Vladivostok; Volgograd; Wales;
Warsaw; Washington; Western Sahara; Whitehorse; Windhoek; Winnipeg; Yakutat; Yakutsk; Yangon; Yekaterinburg; Yemen;
Yerevan; Zambia; Zimbabwe; Zurich; Åland Islands
""".split()).split("; "))

# Names and places that are also ordinary words.
ORDINARY = frozenset("""
Amber Austin Baker Brown Christian Cook Cox Frank Grace Gray Green Hall Hill Jack Jordan King Long Mark Price Reed Ward
White Wood Young Center Nome Nice Mobile Chad Turkey
""".split())
